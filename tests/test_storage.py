import pytest

from slipwise.session import RECOMMENDED_CONF, recommended_conf
from slipwise.sources.storage import configure_object_store, join_uri, path_exists, require_paths


def test_object_store_settings_reach_the_session(spark):
    keys = ["fs.s3a.endpoint", "fs.s3a.path.style.access", "fs.s3a.endpoint.region"]
    previous = {k: spark.conf.get(k, None) for k in keys}
    try:
        # A made-up local endpoint, only to check the settings are applied.
        made = configure_object_store(spark, endpoint="http://127.0.0.1:1", path_style_access=True, region="us-east-1")
        assert made["fs.s3a.endpoint"] == "http://127.0.0.1:1"
        assert spark.conf.get("fs.s3a.path.style.access") == "true"
        hadoop = spark._jsparkSession.sessionState().newHadoopConf()
        assert hadoop.get("fs.s3a.endpoint") == "http://127.0.0.1:1"
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_paths(spark, scratch):
    assert join_uri("s3a://bucket/", "out", "/report.txt") == "s3a://bucket/out/report.txt"
    assert path_exists(spark, scratch)
    with pytest.raises(FileNotFoundError, match="ticket.csv"):
        require_paths(spark, {"client.csv": scratch, "ticket.csv": f"{scratch}/missing.csv"})


def test_recommended_settings():
    conf = recommended_conf(shuffle_partitions=400)
    assert conf["spark.sql.shuffle.partitions"] == "400"
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert "spark.sql.shuffle.partitions" not in RECOMMENDED_CONF
