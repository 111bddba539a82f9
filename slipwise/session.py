"""Session settings the report jobs are designed for.

The library never changes a caller's session on its own.  ``recommended_conf``
lists the settings the plans rely on at scale, and ``build_session`` creates a
session with them for the command line.

* Adaptive execution re-plans at runtime.  It coalesces small shuffle
  partitions, and it splits a skewed join partition -- a client or a bet
  holding a large share of all rows -- into several tasks.
* Broadcast joins stay behind Spark's size threshold: a side is broadcast only
  when its measured size is below it, and otherwise sort-merge joined.
* ``spark.checkpoint.dir`` must name shared storage on a cluster.  The sinks
  and the row numbering checkpoint there; it is read from the session, never
  set here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for the report jobs; ``shuffle_partitions`` sizes the initial shuffle.

    With adaptive execution the initial number only needs to be large enough
    for the biggest stage (about input size / 128 MB); small stages are
    coalesced at runtime.
    """
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(app_name: str = "slipwise", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
