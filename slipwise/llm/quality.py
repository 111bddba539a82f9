"""Quality by importance resampling: keep the documents that good text would produce.

Two generative models count hashed words and word pairs, one over documents
labelled good, one over all documents.  A document's log weight is how much more
likely the first makes it.  Gumbel noise added to the weights turns taking the
highest into sampling without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.llm.text import chunks, find_words, hash_words, id_and_text, semi_join
from slipwise.sources.storage import checkpoint_dir

BUCKETS = 1 << 16
PRIOR = 1.0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SIGN = np.arange(256, dtype=np.uint64)
_SIGN[48:58], _SIGN[65:91], _SIGN[97:123], _SIGN[128:] = 48, 65, 97, 97


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word, its form and every neighbouring pair, and the text each belongs to.

    A form is what the first two and the last two bytes are: capital, small letter,
    digit or which other sign.  A word that repeats itself is one kind of pair.
    """
    data, start, end, counts = find_words(texts)
    hashed = hash_words(data, start, end)
    owner = np.repeat(np.arange(len(texts)), counts)
    pairs = np.where(hashed[1:] == hashed[:-1], np.uint64(0), (hashed[1:] ^ (hashed[:-1] * np.uint64(31))) * _FACTOR)
    inside = owner[1:] == owner[:-1]
    form = np.zeros(len(start), np.uint64)
    for place in (start, np.minimum(start + 1, end - 1), np.maximum(end - 2, start), end - 1):
        form = (form + _SIGN[data[place]] + np.uint64(1)) * _FACTOR
        form ^= form >> np.uint64(31)
    buckets = np.concatenate([hashed, form, pairs[inside]]) >> np.uint64(48)
    return buckets.astype(np.int64), np.concatenate([owner, owner, owner[1:][inside]])


def log_ratios(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """For each bucket, log P(bucket | good) - log P(bucket | all).

    The good model leans on the other with ``PRIOR`` times its own weight, so that
    words which few labelled documents could show say little.
    """
    every = (raw + 0.5) / (raw.sum() + 0.5 * BUCKETS)
    lean = PRIOR * max(good.sum(), 1.0)
    return np.log((good + lean * every) / (good.sum() + lean)) - np.log(every)


def fit(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """Log ratios from counts over all documents and over the teaching good ones of ``sample``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for goods, texts in chunks(batches):
            buckets, owner = features(texts)
            total[0] += np.bincount(buckets, minlength=BUCKETS)
            total[1] += np.bincount(buckets[np.array(goods, bool)[owner]], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["bucket", "raw", "good"])

    teaching = sample.where("teaches AND good").select("doc_id", "good")
    marked = docs.join(F.broadcast(teaching), "doc_id", "left").select(F.coalesce("good", F.lit(False)), "text")
    counted = marked.mapInArrow(count, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    table = counted.toPandas()  # one row for each bucket at most
    out = np.zeros((2, BUCKETS))
    out[:, table["bucket"]] = table[["good", "raw"]].to_numpy().T
    return log_ratios(out[0], out[1])


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_weight) of every document."""
    ratios = ratios.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            buckets, owner = features(texts)
            weight = np.bincount(owner, weights=ratios[buckets], minlength=len(texts))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(weight)], ["doc_id", "log_weight"])

    return docs.mapInArrow(score, "doc_id long, log_weight double")


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight that separates good from bad samples best; minus infinity without both."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    lost = np.cumsum(good[order]) / good.sum()
    caught = np.cumsum(~good[order]) / (~good).sum()
    best = int(np.argmax(caught - lost))
    after = weights[order][min(best + 1, len(order) - 1)]
    return float((weights[order][best] + after) / 2)


def kth_largest(rows: DataFrame, column: str, k: int, most: int = 50_000) -> float:
    """The exact k-th largest value, by counting ever narrower ranges in parallel."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0  # values known to be larger than high
    while True:
        inside = rows.where(F.col(column).between(low, high))
        width = (high - low) / 1024
        if inside.count() <= most or low + width == low:
            return inside.orderBy(F.desc(column)).select(column).limit(k - above).agg(F.min(column)).first()[0]
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
        parts = inside.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in parts.orderBy(F.desc("part")).collect():  # 1,024 at most
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]


def resample(
    docs: DataFrame,
    labels: DataFrame,
    fit_rows: int = 20_000,
    seed: int = 11,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document's ``log_weight`` and whether the sample ``kept`` it.

    ``labels`` has doc_id and quality (1 good, 0 bad); at most ``fit_rows`` of them,
    chosen by hash, are used: half of them teach the model of good text, and the
    others set the weight that best separates good from bad.  As many documents are
    kept as lie above it.  Without both good and bad labels
    all are kept.  Null and empty texts have weight 0.  Noise depends on the id
    alone, so a rerun keeps the same documents, and rows of one id and text share
    their fate.
    """
    checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_column, text_column)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = sample.withColumn("teaches", F.xxhash64("doc_id", F.lit(seed)) % 2 == 0).checkpoint()
    weights = weigh(texts, fit(texts, sample))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weights = weights.withColumn("drawn", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    judged = weights.join(F.broadcast(sample.where("NOT teaches")), "doc_id").select("log_weight", "good").toPandas()
    cut = best_cut(judged["log_weight"].to_numpy(), judged["good"].to_numpy(bool)) if len(judged) else -np.inf
    k = weights.where(F.col("log_weight") >= F.lit(cut)).count()
    lowest = kth_largest(weights, "drawn", k) if k else np.inf
    return weights.select("doc_id", "log_weight", (F.col("drawn") >= F.lit(lowest)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that :func:`resample` leaves out."""
    dropped = resample(docs, labels, **options).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct().checkpoint()
    return semi_join(docs, dropped, "left_anti")
