"""Sum-of-squares packing of tokenised documents into training sequences.

Each document is tokenised and closed with an end id.  Only documents longer
than a sequence are cut.  Every piece then goes where the sum of the squared
counts of open sequences per remaining gap becomes smallest, which keeps all
gaps in supply and leaves almost no room unused.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.llm.text import chunks, find_words, hash_words, id_and_text
from slipwise.sources.storage import checkpoint_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class TokenIds:
    """Token ids of the words between white space, for one tokenizer.

    The tokenizer never joins text across white space and ignores case, so each word
    is encoded once and its ids remembered under its 64-bit hash.  Hashes lie in
    sorted runs, each at least twice as long as the next.  A word takes some
    40 bytes, and the memory starts afresh after ``most`` words.
    """

    def __init__(self, path: str, most: int = 1_500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.encode_part(b"\0")[-1]
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # hashes, where ids start, how many
        self.ids = np.zeros(1 << 16, "<u4")
        self.used = 0

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Each text's ids."""
        data, start, end, words = find_words(texts)
        hashes, first, place = np.unique(hash_words(data, start, end), return_index=True, return_inverse=True)
        if sum(len(run[0]) for run in self.runs) + len(hashes) > self.most:
            self.forget()
        at, count = self.find(hashes)
        new = np.flatnonzero(count < 0)
        if len(new):
            raw = data.tobytes()
            parts = [raw[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)]
            at[new], count[new] = self.add(hashes[new], parts)
        size = count[place]
        total = np.concatenate([[0], np.cumsum(size)])
        found = self.ids[np.repeat(at[place] - total[:-1], size) + np.arange(total[-1])]
        return np.split(found, total[np.cumsum(words)[:-1]])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word start and how many there are, -1 if it is new."""
        at, count = np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        for known, starts, counts in self.runs:
            open_ = np.flatnonzero(count < 0)
            near = np.minimum(np.searchsorted(known, hashes[open_]), len(known) - 1)
            same = known[near] == hashes[open_]
            at[open_[same]], count[open_[same]] = starts[near[same]], counts[near[same]]
        return at, count

    def add(self, hashes: np.ndarray, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [ids for i in range(0, len(parts), 500) for ids in self.encode_parts(parts[i : i + 500])]
        count = np.array([len(ids) for ids in encoded])
        at = self.used + np.cumsum(count) - count
        self.used += int(count.sum())
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids) // 2, self.used - len(self.ids)), "<u4")])
        self.ids[at[0] : self.used] = np.concatenate(encoded)
        self.runs.append((hashes, at, count.astype(np.int32)))
        while len(self.runs) > 1 and 2 * len(self.runs[-1][0]) > len(self.runs[-2][0]):
            merged = [np.concatenate(columns) for columns in zip(self.runs.pop(), self.runs.pop(), strict=True)]
            order = np.argsort(merged[0], kind="stable")
            self.runs.append(tuple(column[order] for column in merged))
        return at, count

    def encode_parts(self, parts: list[bytes]) -> list[np.ndarray]:
        """Ids of each part; all are encoded in one text with a NUL between them, which costs half as much."""
        ids = self.encode_part(b" \0 ".join(parts))
        ends = np.flatnonzero(ids == self.separator)
        if len(ends) != len(parts) - 1:  # some part holds a NUL itself
            return [self.encode_part(part) for part in parts]
        return [ids[a:b] for a, b in zip([0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)], strict=True)]

    def encode_part(self, text: bytes) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(encoded[0].ids, "<u4")


_loaded: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """One memory for each Python worker, kept from task to task."""
    if path not in _loaded:
        _loaded[path] = TokenIds(path)
    return _loaded[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """One row per piece: its document, number, start, length and the checksum of its ids."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_ids(tokenizer_path)
        for ids, texts in chunks(batches):
            rows = []
            for doc_id, tokens in zip(ids, known.encode(texts), strict=True):
                tokens = tokens.tobytes() + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(docs, id_column, text_column).mapInArrow(cut, PIECE_SCHEMA)


PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)  # open sequences per gap
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        # Change of the sum of squares: one gap loses a sequence, a smaller one gains it.
        change = np.where(count[length:] > 0, count[: capacity + 1 - length] - count[length:] + 1.0, np.inf)
        change[0] = 0.5 - count[length] if count[length] else np.inf  # a full sequence leaves no gap
        fresh = count[capacity - length] + 0.5
        best = int(change.argmin())
        if change[best] <= fresh:
            gap = length + best
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, number = capacity, made
            made += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(number)
            count[gap - length] += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    group_rows: int = 250_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Where every piece of every document lies in sequences of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Pieces are dealt by hash into groups of about ``group_rows``, each packed by
    one task, longest pieces first, so work grows with the input and each group
    leaves only its last few sequences partly filled.  A null or empty text is
    one piece with the end id alone.  Repeated rows are packed as often as they
    occur, and an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column).checkpoint()
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        number, offset = place(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=number * groups + group["pack_group"], offset=offset).drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, f"{PIECE_SCHEMA}, sequence_id long, offset long")
