"""Approximate nearest neighbours by inner product, through multi-index hashing.

Several learned rotations turn a vector into 256 sign bits.  The code is split
into 16 substrings, each with its own index.  If two codes differ in at most r
bits, some substring differs in at most r / 16, so probing every index within
that distance retrieves every code in the radius.  What is found is ranked by the
exact inner product of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 256
PARTS = 16


class SignCodes:
    """Sign bits after learned rotations, and the radius that holds near neighbours.

    Vectors get one more component that makes all lengths equal, so that the
    angle to a query follows the inner product.  Rotations are fitted by
    iterative quantisation; each starts from another random one.
    """

    def __init__(self, sample: np.ndarray, longest: float, neighbours: int, kept: float = 0.98, seed: int = 7):
        self.longest = longest
        lifted = self.lift(sample)
        rng = np.random.default_rng(seed)
        dimensions = lifted.shape[1]
        _, _, axes = np.linalg.svd(lifted.T @ lifted)
        turned = lifted @ axes.T
        rotations = []
        while sum(r.shape[1] for r in rotations) < BITS:
            rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
            for _ in range(20):
                u, _, v = np.linalg.svd(np.where(turned @ rotation > 0, 1.0, -1.0).T @ turned)
                rotation = (u @ v).T
            rotations.append(axes.T @ rotation)
        self.planes = np.concatenate(rotations, axis=1)[:, :BITS]
        queries = sample[: min(500, len(sample))]
        codes, asked = self.encode(lifted), self.encode(self.aim(queries))
        scores = queries @ sample.T
        np.fill_diagonal(scores, -np.inf)
        near = np.argsort(-scores, axis=1)[:, :neighbours]
        apart = np.bitwise_count(asked[:, None] ^ codes[near]).sum(axis=2)
        self.radius = int(np.quantile(apart, kept)) if apart.size else BITS

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled**2).sum(axis=1)))
        return np.concatenate([scaled, rest[:, None]], axis=1)

    def aim(self, queries: np.ndarray) -> np.ndarray:
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.concatenate([queries / lengths, np.zeros((len(queries), 1))], axis=1)

    def encode(self, lifted: np.ndarray) -> np.ndarray:
        """(rows, 4) unsigned 64-bit integers; as 16-bit integers these are the 16 substrings."""
        return np.packbits(lifted @ self.planes > 0, axis=1).view(np.uint64)


class MultiIndex:
    """For each substring its distinct values and, per row, which of them it has."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = [np.unique(part, return_inverse=True) for part in codes.view(np.uint16).T]

    def within(self, asked: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) whose codes differ in at most ``radius`` bits: all of them."""
        found = np.zeros((len(self.codes), len(asked)), bool)
        for (values, place), part in zip(self.parts, asked.view(np.uint16).T, strict=True):
            probed = np.bitwise_count(values[:, None] ^ part) <= radius // PARTS
            found |= probed[place]
        row, query = np.nonzero(found)
        near = np.zeros(len(query), np.uint16)
        for word in range(self.codes.shape[1]):
            near += np.bitwise_count(self.codes[row, word] ^ asked[query, word])
        return query[near <= radius], row[near <= radius]


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 10_000,
    shard_rows: int = 16_000,
    block_rows: int = 4_000,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product in
    double precision; ties go to the smaller id, and a row is never its own
    neighbour.  Rotations and radius are fitted on at most ``sample_rows`` rows;
    every row is indexed.  Each shard of about ``shard_rows`` rows answers each
    block of about ``block_rows`` queries.  A query that finds fewer than ``k``
    codes in a shard's radius is compared with the whole shard.  Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do those
    of another length than most.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    schema = "query_id long, vec_id long, score double"
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("asks").alias("asking"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("longest"),
    )
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    flat = sample["vector"].combine_chunks().flatten().to_numpy()
    codes = SignCodes(flat.reshape(-1, usual["size"]), float(np.sqrt(usual["longest"])), k)
    shards, blocks = -(-usual["n"] // shard_rows), max(1, -(-usual["asking"] // block_rows))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    index = rows.select("vec_id", "vector", dealt(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("asks").select("vec_id", "vector", dealt(blocks).alias("block"), every(shards).alias("shard"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)

    def search(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if index_table.num_rows and query_table.num_rows:
            ids, stored = matrix(index_table)
            query_ids, queries = matrix(query_table)
            multi = MultiIndex(codes.encode(codes.lift(stored)))
            for at in range(0, len(queries), 64):
                some, own = queries[at : at + 64], query_ids[at : at + 64]
                hits = codes.encode(codes.aim(some))
                query, row = multi.within(hits, codes.radius)
                few = np.flatnonzero(np.bincount(query, minlength=len(some)) <= k)
                if len(few):
                    rest = ~np.isin(query, few)
                    query = np.concatenate([query[rest], np.repeat(few, len(ids))])
                    row = np.concatenate([row[rest], np.tile(np.arange(len(ids)), len(few))])
                other = ids[row] != own[query]
                query, row = query[other], row[other]
                scores = (stored[row] * some[query]).sum(axis=1)
                top = best(query, ids[row], scores, k)
                out.append((own[query[top]], ids[row[top]], scores[top]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.array([], t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, schema)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
