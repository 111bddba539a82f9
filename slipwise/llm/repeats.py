"""Passages that documents repeat from earlier ones: seed and extend.

A passage is a run of words that also stands in a document with a smaller id.  It
is found in four steps, each exact:

1. **Seeds.**  Every window of ``length`` words holds a few shorter runs; the one
   with the smallest hash is its anchor.  Equal windows have equal anchors, so
   documents without a common anchor share no window.
2. **Extension.**  An anchor is extended both ways over all windows that it stands
   for.  Where the whole extent also stands in an earlier document, so do they.
3. **Edges.**  Other extents differ somewhere, mostly where a passage begins or
   ends.  Only one document for each extent takes part, window by window.
4. **Maximal repeats.**  Windows that touch or overlap are joined.

Only hashes, ids and places are shuffled.  No pairs of documents are built, so a
passage in thousands of documents costs one row for each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slipwise.llm.text import chunks, id_and_text, word_hashes
from slipwise.operators.skew import hot_keys
from slipwise.sources.storage import checkpoint_dir

SPAN = 7  # windows that one anchor can stand for: anchors are length - SPAN + 1 words long
MOST_BROADCAST = 2_000_000  # places of 8 bytes; more are shuffled
_ODD = np.random.default_rng(13).integers(1, 2**62, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# A place packs a mark of the text (30 bits), its first window (30) and how many follow (3).
PLACE_BITS = 33


def mark(text: Column) -> Column:
    """Tells apart texts that share an id."""
    return F.shiftright(F.crc32(text), 2)


def _runs(hashed: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    mixed = np.zeros(max(0, len(hashed) - size + 1), np.uint64)
    for place in range(size):
        mixed = (mixed ^ hashed[place : place + len(mixed)]) * _ODD[place % len(_ODD)]
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _anchored(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: hash, hash of the extent, text, first window there, further ones."""
    hashed, counts = word_hashes(texts, exact=True)
    windows = _runs(hashed, length)
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.flatnonzero(owner[: len(windows)] == owner[length - 1 :])
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    short = _runs(hashed, length - SPAN + 1)
    anchor = np.arange(len(windows)) + np.lib.stride_tricks.sliding_window_view(short, SPAN).argmin(axis=1)
    anchor = anchor[at]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[at[1:]] != owner[at[:-1]])]))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    # The outermost windows cover all words between them.
    extent = (windows[first] * _ODD[0]) ^ (windows[last] * _ODD[1]) ^ (last - first).astype(np.uint64)
    start = np.cumsum(counts) - counts
    return short[anchor[new]], extent, owner[first], first - start[owner[first]], last - first


def _ids(ids: list, owner: np.ndarray) -> pa.Array:
    return pa.array(ids, pa.int64()).take(pa.array(owner))


def _marks(texts: list[bytes]) -> np.ndarray:
    return np.array([zlib.crc32(text) >> 2 for text in texts], np.int64)


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, extent, doc_id, place): one row for each stretch of windows with the same anchor."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, some in chunks(batches):
            anchor, extent, owner, first, more = _anchored(some, length)
            place = _marks(some)[owner] << PLACE_BITS | first << 3 | more
            columns = [pa.array(anchor.view(np.int64)), pa.array(extent.view(np.int64)), _ids(ids, owner), pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "extent", "doc_id", "place"])

    return texts.mapInArrow(scan, "anchor long, extent long, doc_id long, place long")


def with_totals(rows: DataFrame, key: str, **totals: Column) -> DataFrame:
    """``rows`` with aggregates over all rows of their key, however common a key is.

    Rows of keys with more than an average partition are not gathered in one task:
    they are few keys, so their totals are broadcast.
    """
    hot = hot_keys(rows, key)
    over = [total.over(Window.partitionBy(key)).alias(name) for name, total in totals.items()]
    if not hot:
        return rows.select("*", *over)
    keys = F.broadcast(rows.sparkSession.createDataFrame([(k,) for k in hot], f"{key} long"))
    common = rows.join(keys, key, "left_semi")
    known = common.groupBy(key).agg(*[total.alias(name) for name, total in totals.items()])
    return rows.join(keys, key, "left_anti").select("*", *over).unionByName(common.join(F.broadcast(known), key))


def _by_text(places: DataFrame) -> DataFrame:
    """All places of each text, without its mark in them."""
    own = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    return places.groupBy("doc_id", F.shiftright("place", PLACE_BITS).alias("mark")).agg(F.collect_list(own).alias("places"))


def _meet(texts: DataFrame, places: DataFrame, column: str, how: str) -> DataFrame:
    """Texts with their row of ``places``, a checkpoint; it is broadcast if small enough."""
    total = places.agg(F.sum(F.size(column) + 2)).first()[0] or 0
    facts = F.broadcast(places) if total <= MOST_BROADCAST else places
    return texts.withColumn("mark", mark(F.col("text"))).join(facts, ["doc_id", "mark"], how)


def _edges(texts: DataFrame, open_: DataFrame, length: int) -> DataFrame:
    """(window, doc_id, place): each single window of the open places."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in chunks(batches):
            hashed, counts = word_hashes(some, exact=True)
            windows = _runs(hashed, length)
            places = [np.array(row["places"], np.int64) for row in rows]
            owner = np.repeat(np.arange(len(rows)), [len(p) for p in places])
            first, more = np.concatenate(places) >> 3, np.concatenate(places) & 7
            owner = np.repeat(owner, more + 1)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
            at = np.repeat(first, more + 1) + step
            found = windows[(np.cumsum(counts) - counts)[owner] + at]
            place = _marks(some)[owner] << PLACE_BITS | at << 3
            columns = [pa.array(found.view(np.int64)), _ids([row["doc_id"] for row in rows], owner), pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "place"])

    met = _meet(texts, open_, "places", "inner").select(F.struct("doc_id", "places").alias("row"), "text")
    return met.mapInArrow(scan, "window long, doc_id long, place long")


def find_repeats(texts: DataFrame, length: int = 13) -> DataFrame:
    """Maximal repeats of each text that has any: doc_id, mark and repeats (start and end in words)."""
    first = F.min("doc_id")
    anchors = find_anchors(texts.where("doc_id IS NOT NULL"), length)
    shared = with_totals(anchors, "anchor", first=first, last=F.max("doc_id"), low=F.min("extent"), high=F.max("extent"))
    extents = shared.where("first < last").select("extent", "doc_id", "place", (F.col("low") != F.col("high")).alias("mixed")).checkpoint()
    settled = with_totals(extents, "extent", first=first).checkpoint()
    # Of an anchor's different extents, the earliest document of each stands for all.
    open_ = _by_text(settled.where("mixed AND doc_id = first").select("doc_id", "place")).checkpoint()
    single = with_totals(_edges(texts, open_, length).checkpoint(), "window", first=first)
    repeated = settled.select("doc_id", "place", "first").unionByName(single.select("doc_id", "place", "first")).where("doc_id > first")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for places in batch.column("places"):
                windows = np.sort(places.values.to_numpy())
                start, end = windows >> 3, np.maximum.accumulate((windows >> 3) + (windows & 7) + length)
                new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                ends = end[np.append(new[1:], len(end)) - 1]
                merged.append([{"start": a, "end": b} for a, b in zip(start[new].tolist(), ends.tolist(), strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), pa.array(merged, kind)], ["doc_id", "mark", "repeats"])

    return _by_text(repeated.select("doc_id", "place")).mapInArrow(merge, "doc_id long, mark long, repeats array<struct<start:long,end:long>>")


def remove_repeats(docs: DataFrame, length: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the passages of ``length`` words or more that an earlier one has.

    Returns doc_id, n_words, n_removed, repeats (start and end of each passage, in
    words) and text, the words that stay, joined by single spaces.  A document is
    earlier if its id is smaller.  All documents are judged as they came in, and
    repeats within one document or between rows of one id stay.

    A null text has no words.  Rows without an id keep all words and take none from
    others.  Repeated rows give repeated results, an empty table none, and other
    columns are left out.
    """
    if length <= SPAN:
        raise ValueError(f"a passage needs more than {SPAN} words")
    checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_column, text_column)
    repeats = find_repeats(texts, length).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in chunks(batches):
            out = []
            for row, text in zip(rows, some, strict=True):
                words, kept, at = text.split(), [], 0
                for repeat in row["repeats"] or []:
                    kept += words[at : repeat["start"]]
                    at = repeat["end"]
                kept += words[at:]
                out.append((row["doc_id"], len(words), len(words) - len(kept), row["repeats"] or [], b" ".join(kept)))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = (pa.int64(), pa.int64(), pa.int64(), kind, pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "repeats", "text"])

    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start:long,end:long>>, text binary"
    met = _meet(texts, repeats, "repeats", "left").select(F.struct("doc_id", "repeats").alias("row"), "text")
    return met.mapInArrow(cut, schema).withColumn("text", F.col("text").cast("string"))
