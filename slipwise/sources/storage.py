"""File-system helpers over Hadoop URIs (``file://``, ``hdfs://``, ``s3a://`` ...).

The report job reads and writes through Spark's Hadoop file-system layer, so any
URI the cluster can resolve works.  Object stores need their connector on the
classpath (``hadoop-aws`` for ``s3a://``); :func:`configure_object_store` sets the
endpoint, path-style access and credentials for the current session.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def configure_object_store(
    spark: SparkSession,
    endpoint: str | None = None,
    path_style_access: bool = True,
    access_key: str | None = None,
    secret_key: str | None = None,
    region: str | None = None,
    ssl_enabled: bool | None = None,
) -> dict[str, str]:
    """Points the session's ``s3a://`` file system at an object store.

    A custom endpoint with path-style access is what self-hosted or emulated
    stores need.  The Hadoop keys are set as session confs: Spark copies every
    session conf into the Hadoop configuration of the session's reads, writes
    and file operations.  (A ``spark.hadoop.`` prefix is only stripped when
    the application starts, not at runtime.)  Returns the settings made.
    """
    settings: dict[str, str] = {"fs.s3a.path.style.access": str(path_style_access).lower()}
    if endpoint is not None:
        settings["fs.s3a.endpoint"] = endpoint
    if access_key is not None:
        settings["fs.s3a.access.key"] = access_key
    if secret_key is not None:
        settings["fs.s3a.secret.key"] = secret_key
    if region is not None:
        settings["fs.s3a.endpoint.region"] = region
    if ssl_enabled is not None:
        settings["fs.s3a.connection.ssl.enabled"] = str(ssl_enabled).lower()
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def join_uri(root: str, *names: str) -> str:
    out = root.rstrip("/")
    for name in names:
        out = f"{out}/{name.strip('/')}"
    return out


def hadoop_conf(spark: SparkSession):
    """The Hadoop configuration of the session, with the session's confs copied in."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def hadoop_path(spark: SparkSession, uri: str):
    return spark._jvm.org.apache.hadoop.fs.Path(uri)


def file_system(spark: SparkSession, uri: str):
    return hadoop_path(spark, uri).getFileSystem(hadoop_conf(spark))


def path_exists(spark: SparkSession, uri: str) -> bool:
    return bool(file_system(spark, uri).exists(hadoop_path(spark, uri)))


def require_paths(spark: SparkSession, uris: dict[str, str]) -> None:
    """Raises ``FileNotFoundError`` naming every missing input, before any work."""
    missing = [f"{name} ({uri})" for name, uri in uris.items() if not path_exists(spark, uri)]
    if missing:
        raise FileNotFoundError("missing input: " + ", ".join(missing))


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(name, length) of the files directly in a folder."""
    fs = file_system(spark, folder)
    path = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [
        (status.getPath().getName(), int(status.getLen()))
        for status in fs.listStatus(path)
        if status.isFile()
    ]


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs = file_system(spark, folder)
    path = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]


def delete_path(spark: SparkSession, uri: str) -> bool:
    return bool(file_system(spark, uri).delete(hadoop_path(spark, uri), True))


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Moves ``source`` onto ``target``, replacing it.

    On local disk and HDFS the rename is atomic, so readers see either the old or
    the new file.  On object stores a rename is a server-side copy; the bytes never
    pass through this process.
    """
    if file_system(spark, target).getUri().getScheme() == "file":
        # Hadoop's own rename deletes a local target first.  The target's checksum file, which
        # Hadoop wrote beside it, goes before the target changes: without one the file is read
        # unchecked, but with another file's it could not be read at all.
        old, new = (hadoop_path(spark, uri).toUri().getPath() for uri in (source, target))
        checksum = os.path.join(os.path.dirname(new), f".{os.path.basename(new)}.crc")
        if os.path.exists(checksum):
            os.remove(checksum)
        os.replace(old, new)
        return
    jvm = spark._jvm
    conf = hadoop_conf(spark)
    src = hadoop_path(spark, source)
    dst = hadoop_path(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(src, dst, options)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, which must be shared storage.

    Set ``spark.checkpoint.dir`` on a cluster; it is read from the session.
    Only a local session without one (tests, a laptop) gets a private folder;
    any other session without one is an error, since executors on other
    machines could not read a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage (HDFS, object store)")
        import tempfile

        configured = tempfile.mkdtemp(prefix="slipwise-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for a job's own intermediate data."""
    import uuid

    return join_uri(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
