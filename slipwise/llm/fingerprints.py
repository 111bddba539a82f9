"""Quartile bucket digests: short fingerprints that stay alike when texts do.

Hashed byte triplets are counted in 256 buckets.  A bucket's digit says in which
quarter of all buckets its count lies, so the digest keeps the text's profile
but neither its words nor its size.  The length is encoded beside it.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.llm.text import id_and_text

BUCKETS = 256
WINDOW = 5
FIRST_ID = -(2**63)

# A fixed random byte for each byte value and place in a triplet of the window.
_TABLES = np.random.default_rng(2048).integers(0, BUCKETS, (6, 3, 256), dtype=np.uint8)
_PLACES = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))


def fingerprint(text: bytes) -> str:
    """132 hexadecimal digits: length, two quartile ratios, then two bits for each bucket.

    Equal texts have equal fingerprints.  The empty text's buckets are all zero.
    """
    count = np.zeros(BUCKETS, np.int64)
    if text:
        data = np.frombuffer(text + bytes(WINDOW - 1), np.uint8)
        at = [data[i : i + len(text)] for i in range(WINDOW)]
        for tables, (a, b, c) in zip(_TABLES, _PLACES, strict=True):
            count += np.bincount(tables[0][at[a]] ^ tables[1][at[b]] ^ tables[2][at[c]], minlength=BUCKETS)
    low, middle, high = np.sort(count)[[63, 127, 191]].tolist()
    digits = (count > low).astype(np.uint8) + (count > middle) + (count > high)
    packed = digits[0::4] | digits[1::4] << 2 | digits[2::4] << 4 | digits[3::4] << 6
    size = min(255, round(8 * np.log2(len(text) + 1)))
    ratios = (15 * low // max(high, 1)) << 4 | 15 * middle // max(high, 1)
    return bytes([size, ratios]).hex() + packed.tobytes().hex()


@functools.lru_cache(maxsize=4)
def _remembered(text: bytes) -> str:
    """Every text is fingerprinted as a document and as a successor, one right after the other."""
    return fingerprint(text)


def _digits(print_: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(print_[4:]), np.uint8)
    return np.stack([packed >> shift & 3 for shift in (0, 2, 4, 6)], axis=1).reshape(-1).astype(np.int16)


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, down to 0 for those as far apart as unrelated data.

    The difference adds up how many quarters each bucket moved, one point for each
    eighth of an octave in length beyond an octave, and the ratios' change.  It is
    bounded by what independent digests differ by on average, 1.25 a bucket.
    """
    if a == b:
        return 1.0
    size_a, size_b, ratio_a, ratio_b = int(a[:2], 16), int(b[:2], 16), int(a[2:4], 16), int(b[2:4], 16)
    apart = int(np.abs(_digits(a) - _digits(b)).sum()) + max(0, abs(size_a - size_b) - 8)
    apart += abs((ratio_a >> 4) - (ratio_b >> 4)) + abs((ratio_a & 15) - (ratio_b & 15))
    return max(0.0, 1.0 - apart / (1.25 * BUCKETS))


def map_with_next(docs: DataFrame, function: Callable, schema: str, types: list[pa.DataType]) -> DataFrame:
    """Calls ``function(doc_id, text, next_text)`` for every document and its successor.

    ``docs`` has the columns of :func:`id_and_text`.  The order is ascending by
    doc_id, then text; null ids come first, and the last document is followed by
    the first.  Documents are dealt into ranges of ids between approximate
    quantiles.  A quantile is itself an id, so the document that starts a range
    is also sent to the range before it, and one shuffle brings all neighbours
    together.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * partitions
    key = F.coalesce("doc_id", F.lit(FIRST_ID))
    steps = [i / ranges for i in range(1, ranges)]
    first, found = docs.select(key.alias("key")).agg(F.min("key"), F.percentile_approx("key", steps, 10 * ranges)).first()
    cuts = np.array(sorted({cut for cut in found or [] if cut > first}), np.int64)

    @F.pandas_udf("array<int>")
    def slots(keys: pd.Series) -> pd.Series:
        """Twice the range of each id; one more where the document only follows others."""
        values = keys.to_numpy(np.int64)
        own = np.searchsorted(cuts, values, side="right")
        starts = np.isin(values, cuts)
        out = [[2 * k, 2 * k - 1] if start else [2 * k] for k, start in zip(own.tolist(), starts.tolist(), strict=True)]
        for i in np.flatnonzero(values == first).tolist():
            out[i] = [*out[i], 2 * len(cuts) + 1]
        return pd.Series(out)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, size = None, [], 0
        for batch in batches:
            for slot, doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                text = value.as_py()
                if waiting and waiting[0] == slot // 2:
                    rows.append(function(waiting[1], waiting[2], text))
                    size += 1
                waiting = (slot // 2, doc_id, text) if slot % 2 == 0 else None
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                rows = []

    names = [part.split()[0] for part in schema.split(", ")]
    dealt = docs.select(F.explode(slots(key)).alias("slot"), "doc_id", "text")
    together = dealt.repartition(partitions, F.shiftright("slot", 1)).sortWithinPartitions("slot", "doc_id", "text")
    return together.mapInArrow(walk, schema)


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from a different one.

    The edited text is the document with its last half (rounded down, in code
    points) replaced by as much of the next document's beginning as there is.
    Returns the sizes, both fingerprints, the edited text's SHA-256, and how
    alike the document is to its edited text and to the next document.  A null
    text is empty; repeated ids are ordered by text; a single document is its
    own successor.
    """

    def compare(doc_id: int, text: bytes, next_text: bytes) -> tuple:
        characters = text.decode("utf-8", "replace")
        half = len(characters) // 2
        # Four bytes hold any code point, so this part of the next text is enough.
        taken = next_text[: 4 * half].decode("utf-8", "ignore")[:half]
        edited = (characters[: len(characters) - half] + taken).encode()
        own, changed, other = _remembered(text), fingerprint(edited), _remembered(next_text)
        return doc_id, len(characters), hashlib.sha256(edited).hexdigest(), own, changed, likeness(own, changed), likeness(own, other)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return map_with_next(id_and_text(docs, id_column, text_column), compare, schema, types)
