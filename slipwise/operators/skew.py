"""Joins that stay balanced when one key holds a large share of the rows.

A shop's counter account can own a third of all slips, and a cup final can
appear on a large share of all legs.  In a hash-partitioned join every row of
such a key lands in one task.  ``skew_join`` finds the *hot* keys of the big
side, those with more rows than an average partition, and splits each into parts
of about that size by a salt.  The matching rows of the small side are repeated
for each salt.  All hot keys together have at most twice as many salts as there
are partitions, so little is repeated and their table is safe to broadcast.  NULL
keys are spread too.  The result equals the plain join, whichever keys are hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT, SALTS = "_salt", "_salts"


MOST_KEYS = 10_000  # the largest k of approx_top_k


def partitions_of(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(big: DataFrame, key: str, partitions: int | None = None) -> dict[object, int]:
    """Keys of ``big`` with more rows than an average of ``partitions``, each with its number of salts.

    One pass keeps a small sketch of frequent keys in each task, and no row is
    shuffled.  The sketch may misjudge a key close to the limit, which changes how
    rows are laid out but not the result of a join.  NULL is left out.
    """
    partitions = partitions or partitions_of(big)
    most = min(partitions, MOST_KEYS)
    tracked = min(1_000_000, max(10_000, 16 * most))
    found = big.select(F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"approx_top_k(key, {most}, {tracked}) FILTER (WHERE key IS NOT NULL)").alias("top"),
    ).first()
    salts = {item["item"]: -(-item["count"] * partitions // found["rows"]) for item in found["top"] or []}
    return {value: n for value, n in salts.items() if n > 1}


def skew_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot: dict[object, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` salted.

    ``how`` is one of inner, left, left_semi, left_anti (``big`` on the left,
    so each big row meets at most the one copy of a small row with its salt).
    Pass ``hot`` to reuse known hot keys; otherwise they are measured.  Salts are
    hashes of whole rows, so ``big`` should keep a column in which its rows differ.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for salting: {how}")
    partitions = partitions or partitions_of(big)
    hot = hot_keys(big, key, partitions) if hot is None else hot
    schema = T.StructType([T.StructField(key, big.schema[key].dataType), T.StructField(SALTS, T.IntegerType())])
    salts = F.broadcast(big.sparkSession.createDataFrame(list(hot.items()), schema))
    # NULL keys match nothing, so they may go anywhere, and one task should not get them all.
    parts = F.when(F.col(key).isNull(), partitions).otherwise(F.coalesce(SALTS, F.lit(1)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), parts)
    salted_big = big.join(salts, key, "left").withColumn(SALT, salt).drop(SALTS)
    every = F.sequence(F.lit(0).cast("long"), F.coalesce(SALTS, F.lit(1)).cast("long") - 1)
    salted_small = small.join(salts, key, "left").withColumn(SALT, F.explode(every)).drop(SALTS)
    return salted_big.join(salted_small, [key, SALT], how).drop(SALT)
