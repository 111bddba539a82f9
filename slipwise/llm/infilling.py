"""Fill-in-the-middle training texts, cut through a learned rank index.

A text is cut at two characters and its parts are put in another order, so that a
model learns to write what stands between a beginning and an end.  Cuts count
characters, but texts are stored as UTF-8 bytes.  A small index, learned from the
boundaries of all characters of many texts, turns one into the other: a few line
segments predict where a character starts, and stored residuals correct the
prediction exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwise.llm.text import chunks, id_and_text

MARKS = ("<P>", "<S>", "<M>")  # open the prefix, the suffix and the middle


class RankIndex:
    """The offset of every boundary by its rank, as line segments and small residuals.

    Each segment starts at a boundary and is as long as one line can stay within
    ``error`` of all its offsets.
    """

    def __init__(self, offsets: np.ndarray, error: int = 100):
        starts, slopes, at = [0], [], 0
        while True:
            end, slope = self._reach(offsets, at, error)
            slopes.append(slope)
            if end == len(offsets):
                break
            starts.append(end)
            at = end
        self.starts, self.slopes = np.array(starts), np.array(slopes)
        self.bases = offsets[self.starts]
        lengths = np.diff(np.append(self.starts, len(offsets)))
        steps = np.arange(len(offsets)) - np.repeat(self.starts, lengths)
        guesses = np.repeat(self.bases, lengths) + np.rint(np.repeat(self.slopes, lengths) * steps).astype(np.int64)
        self.residuals = (offsets - guesses).astype(np.int8)

    @staticmethod
    def _reach(offsets: np.ndarray, start: int, error: int) -> tuple[int, float]:
        """Where the segment from ``start`` ends (exclusive), and its slope.

        Every further offset narrows the slopes that are possible, until none is left.
        """
        least, most, at, size = -np.inf, np.inf, start + 1, 1024
        while at < len(offsets):
            rise = offsets[at : at + size] - offsets[start]
            run = np.arange(at - start, at - start + len(rise))
            low = np.maximum(np.maximum.accumulate((rise - error) / run), least)
            high = np.minimum(np.minimum.accumulate((rise + error) / run), most)
            broken = np.flatnonzero(low > high)
            if len(broken):
                last = broken[0] - 1
                if last >= 0:
                    least, most = low[last], high[last]
                return at + int(broken[0]), float(least + most) / 2
            least, most, at, size = low[-1], high[-1], at + len(rise), 2 * size
        return len(offsets), 0.0 if np.isinf(least) else float(least + most) / 2

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of boundaries with these ranks."""
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        guesses = np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)
        return self.bases[segment] + guesses + self.residuals[ranks]


def _draw(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four random 32-bit numbers, always the same for one seed and document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[at : at + 4]) for at in (0, 4, 8, 12))


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each text with its middle moved to the end, behind the marks of :data:`MARKS`.

    Returns doc_id, n (characters), form, prefix_chars, middle_chars and output.
    Cuts and forms are drawn at random from ``seed`` and the id.  About
    ``percent`` of all texts are reordered: as ``psm`` (prefix, suffix, middle), or
    ``suffix_first_percent`` of them as ``spm``.  The others stay ``plain``, as do
    empty texts and those that hold a mark; their two lengths are null.  A null
    text counts as empty, a null id as an empty one.  Repeated rows give repeated
    results, an empty table none, and other columns are left out.
    """
    prefix_mark, suffix_mark, middle_mark = marks = tuple(m.encode() for m in MARKS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            whole = b"".join(texts)
            data = np.frombuffer(whole, np.uint8)
            boundaries = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            index = RankIndex(boundaries)
            first = np.searchsorted(boundaries, np.cumsum([0, *map(len, texts)]))
            sizes = np.diff(first)
            draws = [_draw(seed, doc_id) for doc_id in ids]
            cuts = np.array([sorted((a % (n + 1), b % (n + 1))) for (a, b, *_), n in zip(draws, sizes.tolist(), strict=True)])
            at = index.offsets(first[:-1, None] + cuts)
            ends = np.cumsum([len(text) for text in texts])
            rows = []
            for (*_, plain, order), text, n, (one, two), (left, right), end in zip(
                draws, texts, sizes.tolist(), cuts.tolist(), at.tolist(), ends.tolist(), strict=True
            ):
                if not text or plain % 100 >= percent or any(mark in text for mark in marks):
                    rows.append((n, "plain", None, None, text))
                    continue
                prefix = prefix_mark + whole[end - len(text) : left]
                suffix = suffix_mark + whole[right:end]
                middle = middle_mark + whole[left:right]
                suffix_first = order % 100 < suffix_first_percent
                parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
                rows.append((n, "spm" if suffix_first else "psm", one, two - one, b"".join(parts)))
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *columns], names)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    made = id_and_text(docs, id_column, text_column).mapInArrow(cut, schema)
    return made.withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The original text, from a reordered one and its form.

    A reordered text holds every mark once, since texts with marks stay plain.
    """
    prefix_mark, suffix_mark, middle_mark = MARKS

    def between(opening: str, closing: str | None) -> Column:
        rest = F.substring_index(output, opening, -1)
        return F.substring_index(rest, closing, 1) if closing else rest

    middle = between(middle_mark, None)
    psm = F.concat(between(prefix_mark, suffix_mark), middle, between(suffix_mark, middle_mark))
    spm = F.concat(between(prefix_mark, middle_mark), middle, between(suffix_mark, prefix_mark))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
