"""Whole texts as UTF-8 bytes, and how tasks walk through them.

A *word* is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z in lower case.  Words are found in
the bytes of many texts at once.
"""

from __future__ import annotations

import ctypes
import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19  # arrays beside the text take some 60 times as much


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Two columns, ``doc_id`` (long) and ``text`` (binary, whole); a null text is empty.

    Other columns of ``docs`` are left out, so their names cannot clash.
    """
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )


def release_memory() -> None:
    """Gives freed memory back to the system, so that a waiting worker holds little."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # part of glibc only
    if trim:
        trim(0)


def chunks(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of the next documents, about ``limit`` bytes at a time.

    The first column holds ids, or structs of an id and more, and the second texts.
    A longer text comes alone and whole.
    """
    ids: list = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            value = text.as_py()
            if texts and size + len(value) > limit:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(value)
            size += len(value)
        release_memory()
    if texts:
        yield ids, texts
        ids, texts = [], []
    release_memory()


_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# A random number for each byte value; in the second table the same for a letter in either case.
_EXACT = np.random.default_rng(256).integers(0, 2**63, 256, dtype=np.uint64)
_BYTE = _EXACT.copy()
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses, modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        power = np.full(size, base, np.uint64)
        power[0] = 1
        out.append(np.multiply.accumulate(power))
    return out[0], out[1]


def find_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes with spaces between, each word's start and end there, and words per text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    first = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return data, start, end, np.diff(np.searchsorted(start, first))


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, exact: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, the same for equal words; ``exact`` tells A-Z from a-z.

    All words are hashed at once as polynomials over their bytes, without a step
    of Python for each.
    """
    power, inverse = _powers(1 << len(data).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_EXACT if exact else _BYTE)[data] * power[: len(data)], dtype=np.uint64)])
    hashed = (total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64)
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(32)
    return hashed


def word_hashes(texts: list[bytes], exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of these texts, in order, and each text's number of words."""
    data, start, end, counts = find_words(texts)
    return hash_words(data, start, end, exact), counts


def keep_first(memory: dict, most: int = 250_000) -> None:
    """Forgets all but the entries learned first, which common words mostly are.

    Called at the end of a task, so that a waiting worker holds little memory.
    """
    first = list(itertools.islice(memory.items(), most))
    memory.clear()
    memory.update(first)
    first.clear()
    release_memory()


SIEVE = 1 << 17  # rows of 64 bits each, whatever the number of ids


def semi_join(docs: DataFrame, ids: DataFrame, how: str = "left_semi", most: int = 100_000) -> DataFrame:
    """``docs.join(ids, "doc_id", how)``, left_semi or left_anti, with little broadcast and few texts moved.

    Up to ``most`` ids are broadcast.  Of more, only a table of bits is, whose size is
    fixed: it tells which documents may be among ``ids``, and these alone are shuffled
    to find out.  ``ids`` holds each id once and must be cheap to read, as a checkpoint is.
    """
    if ids.count() <= most:
        return docs.join(F.broadcast(ids), "doc_id", how).select(docs.columns)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * SIEVE))
    row, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    bits = ids.groupBy(row.alias("_row")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    sifted = docs.withColumn("_row", row).join(F.broadcast(bits), "_row", "left")
    maybe = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), bit) == 1
    found = sifted.where(maybe).select(docs.columns).join(ids, "doc_id", how).select(docs.columns)
    return found if how == "left_semi" else found.unionByName(sifted.where(~maybe).select(docs.columns))
