"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # Calendar expressions generate long methods; let the JIT compile them.
    "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
}


def get_spark(app_name: str = "kalends", master: str | None = None,
              shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a SparkSession configured for calendar work (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(_DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def sql_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change one SQL setting of the session for the length of a ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without the
    setting gets a fresh folder of its own; a cluster session must name one.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="kalends-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables a job writes.

    Spark adds a random folder for each session to ``spark.checkpoint.dir``. The configured folder itself is used here,
    so that a later session finds the progress and the tables of an earlier one.
    """
    own = shared_dir(spark)
    base = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or own).rstrip("/")
    return "/".join([base, "kalends", *parts])


def fs_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def fs_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def fs_list(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder (empty if it is absent)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def fs_stamp(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of a file, or of the files directly in a folder; it changes when they do."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return ""
    return ",".join(sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(p)))


def fs_write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker) through the Hadoop file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def fs_read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`fs_write_text`."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        data = bytearray()
        buf = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 4096, False)
        data.extend(bytes(buf.toByteArray()))
    finally:
        stream.close()
    return data.decode("utf-8")
