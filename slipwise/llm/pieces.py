"""SentencePiece encoding and decoding by suffix-array matching.

New stretches of text are laid end to end and their suffixes sorted.  A binary
search then finds every occurrence of every piece as one range of the suffix
array.  Each occurrence is an edge from its start to its end; edges are sorted
by end and relaxed in that order.  A prefix has exactly one last piece that merging
by rank could leave next to the one before it, so the relaxed path is what the
vocabulary's own merging gives.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slipwise.llm.text import chunks, id_and_text, keep_first

MARK = "▁".encode()  # stands for a space
UNIT = re.compile(rb" *[^ ]+| +")
BETWEEN = b"\xff"  # never part of UTF-8
NONE, START = -1, -2


class Pieces(dict):
    """Ids of stretches between spaces, as little-endian 32-bit integers, for one vocabulary.

    No piece joins a letter to a space after it, so every stretch is encoded once
    and remembered.  The memory starts afresh when it is full.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        import sentencepiece

        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.most = most
        self.size = model.vocab_size()
        self.byte = {int(model.id_to_piece(i)[3:5], 16): i for i in range(self.size) if model.is_byte(i)}
        self.rank = {
            model.id_to_piece(i).encode(): (-model.get_score(i), i)
            for i in range(self.size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        }
        if any(MARK in piece.lstrip(MARK) for piece in self.rank):
            raise ValueError("this vocabulary has pieces that reach across a space")
        self.names = {i: piece for piece, (_, i) in self.rank.items()}
        self.decoded = {i: piece.replace(MARK, b" ") for i, piece in self.names.items()} | {i: bytes([b]) for b, i in self.byte.items()}
        self.is_byte = np.zeros(self.size, bool)
        self.is_byte[list(self.byte.values())] = True
        ordered = sorted(piece for piece in self.rank if piece.strip(MARK) or piece == MARK)
        self.longest = max(map(len, ordered))
        self.sorted = np.array(ordered, f"S{self.longest}")
        self.after = np.array([piece[:-1] + bytes([piece[-1] + 1]) for piece in ordered], f"S{self.longest}")
        self.ids = np.array([self.rank[piece][1] for piece in ordered])
        self.lengths = np.array([len(piece) for piece in ordered])
        self.fits: dict[int, bool] = {}

    def merge(self, text: bytes) -> list[bytes]:
        """Merges neighbours, best rank first and leftmost among equals."""
        parts = [c.encode() for c in text.decode("utf-8", "replace")]
        count = len(parts)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        waiting: list[tuple[float, int, bytes]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < count:
                joined = parts[left] + parts[after[left]]
                if joined in self.rank:
                    heapq.heappush(waiting, (self.rank[joined][0], left, joined))

        for left in range(count - 1):
            offer(left)
        while waiting:
            _, left, joined = heapq.heappop(waiting)
            right = after[left]
            if not parts[left] or right == count or parts[left] + parts[right] != joined:
                continue  # one of the two has been merged since
            parts[left], parts[right] = joined, b""
            after[left] = after[right]
            if after[right] < count:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part]

    def neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging would leave each pair of pieces side by side."""
        free = (left < 0) | self.is_byte[left] | self.is_byte[right]
        pairs, place = np.unique(np.where(free, -1, left * self.size + right), return_inverse=True)
        known = np.ones(len(pairs), bool)
        for i, pair in enumerate(pairs.tolist()):
            if pair >= 0:
                fit = self.fits.get(pair)
                if fit is None:
                    a, b = (self.names[x] for x in divmod(pair, self.size))
                    fit = self.fits[pair] = self.merge(a + b) == [a, b]
                known[i] = fit
        return known[place]

    def edges(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every occurrence of every piece, and of bytes no piece covers."""
        padded = np.frombuffer(data + bytes(self.longest), np.uint8)
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[: len(data)]
        keys = np.ascontiguousarray(suffixes).view(f"S{self.longest}").reshape(-1)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        low, high = np.searchsorted(keys, self.sorted), np.searchsorted(keys, self.after)
        times = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
        start, ids, length = order[at], np.repeat(self.ids, times), np.repeat(self.lengths, times)
        raw = padded[: len(data)]
        width = np.select([raw < 0x80, raw < 0xC0, raw < 0xE0, raw < 0xF0], [1, 0, 2, 3], 4)
        covered = np.zeros(len(data), bool)
        covered[start[length == width[start]]] = True
        bare = np.flatnonzero(~covered & (width > 0) & (raw != BETWEEN[0]))
        # A character without a piece becomes its bytes, one edge for each.
        bare = np.repeat(bare, width[bare]) + np.concatenate([np.arange(n) for n in width[bare]] or [np.array([], int)])
        single = np.array([self.byte.get(b, 0) for b in range(256)])
        return (
            np.concatenate([start, bare]),
            np.concatenate([start + length, bare + 1]),
            np.concatenate([ids, single[raw[bare]]]),
        )

    def learn(self, new: list[bytes]) -> None:
        texts = [part.replace(b" ", MARK) if part[:1] == b" " else MARK + part for part in new]
        data = BETWEEN.join(texts) + BETWEEN
        first = np.cumsum([0, *(len(text) + 1 for text in texts)])
        begin, finish = first[:-1], first[1:] - 1
        start, end, piece = self.edges(data)
        unit = np.searchsorted(begin, start, side="right") - 1
        level = end - begin[unit]
        order = np.argsort(level, kind="stable")
        start, end, piece, level = start[order], end[order], piece[order], level[order]
        last = np.full(len(data) + 1, NONE)
        came = np.zeros(len(data) + 1, np.int64)
        last[begin] = START
        steps = np.flatnonzero(np.concatenate([[True], level[1:] != level[:-1], [True]])) if len(level) else []
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            reached = a + np.flatnonzero(last[start[a:b]] != NONE)
            reached = reached[self.neighbours(last[start[reached]], piece[reached])]
            last[end[reached]] = piece[reached]
            came[end[reached]] = start[reached]
        units, ids, at, owner = [], [], finish.copy(), np.arange(len(new))
        while len(owner):
            units.append(owner)
            ids.append(last[at])
            at = came[at]
            more = at > begin[owner]
            at, owner = at[more], owner[more]
        units, ids = np.concatenate(units)[::-1], np.concatenate(ids)[::-1].astype("<u4")
        order = np.argsort(units, kind="stable")
        ends = np.cumsum(np.bincount(units, minlength=len(new))).tolist()
        packed = ids[order].tobytes()
        for i, part in enumerate(new):
            self[part] = packed[4 * ends[i - 1] if i else 0 : 4 * ends[i]]
            if b"  " in part or part[-1:] == b" ":  # runs of spaces are pieces of equal rank
                self[part] = np.array([i for p in self.merge(texts[i]) for i in self._ids(p)], "<u4").tobytes()

    def _ids(self, piece: bytes) -> list[int]:
        return [self.rank[piece][1]] if piece in self.rank else [self.byte[b] for b in piece]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids, packed; the same as the vocabulary's own encoder gives."""
        parts = []
        for text in texts:
            text = text.replace(MARK, b" ")
            plain = text and b"  " not in text and text[:1] != b" " and text[-1:] != b" "
            parts.append(text.split(b" ") if plain else UNIT.findall(b" " + text) if text else [])
        wanted = set().union(*parts)
        if len(self) + len(wanted) > self.most:
            self.clear()
        new = [part for part in wanted if part not in self]
        for at in range(0, len(new), 50_000):
            self.learn(new[at : at + 50_000])
        return [b"".join(map(self.__getitem__, own)) for own in parts]

    def decode(self, ids: bytes) -> bytes:
        """The text of packed ids; the space that encoding puts first is taken off."""
        return b"".join(map(self.decoded.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:]


_loaded: dict[str, Pieces] = {}


def load_pieces(path: str) -> Pieces:
    """One memory for each Python worker, kept from task to task."""
    if path not in _loaded:
        _loaded[path] = Pieces(path)
    return _loaded[path]


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every whole text (array of int).  Null and empty texts have none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_pieces(model_path)
        for numbers, texts in chunks(batches):
            found = [np.frombuffer(ids, "<i4") for ids in known.encode(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "ids"])
        keep_first(known)

    return id_and_text(docs, id_column, text_column).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Texts of the piece ids that :func:`encode_documents` returns; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_pieces(model_path)
        for batch in batches:
            texts = [known.decode(np.array(ids.as_py() or [], "<u4").tobytes()).decode("utf-8", "replace") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def check_round_trip(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's number of pieces, checksum of its ids, and whether they decode to its text.

    They always do, except that the character U+2581 comes back as a space.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_pieces(model_path)
        for numbers, texts in chunks(batches):
            found = known.encode(texts)
            columns = [
                pa.array(numbers, pa.int64()),
                pa.array([len(ids) // 4 for ids in found], pa.int64()),
                pa.array([zlib.crc32(ids) for ids in found], pa.int64()),
                pa.array([known.decode(ids) == text for ids, text in zip(found, texts, strict=True)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_ids", "ids_crc32", "same"])
        keep_first(known)

    return id_and_text(docs, id_column, text_column).mapInArrow(check, "doc_id long, n_ids long, ids_crc32 long, same boolean")
