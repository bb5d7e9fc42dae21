"""Session helpers: building a session, and finding shared folders for outputs.

Jobs write their artifacts (prepared tables, manifests, models, stream sinks and
checkpoints) under a folder that every executor can reach.  That folder is taken
from the session: ``spark.tabflow.outputDir`` when set, else a ``tabflow`` folder
inside the session's checkpoint directory.  Only a local-mode session without a
checkpoint directory gets a fresh temporary one, since on a cluster a
machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tabflow.outputDir"


def build_session(master: str = "local[*]", app_name: str = "tabflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared checkpoint folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabflow-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tabflow"


def lasting_root(spark: SparkSession) -> str:
    """The output folder that later sessions with the same settings find again."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir",
                                                                         None)
    return configured.rstrip("/") + "/tabflow-lasting" if configured else output_root(spark)


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """A folder no earlier run has used, for one run of one job."""
    return f"{output_root(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so remote stores work."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def require_path(spark: SparkSession, path: str, what: str = "input") -> str:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a manifest or record) through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


@contextmanager
def case_sensitive(spark: SparkSession):
    """Resolve column names case-sensitively inside the block, then restore the setting."""
    before = spark.conf.get("spark.sql.caseSensitive", "false")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def app_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


__all__ = [
    "build_session", "checkpoint_dir", "output_root", "lasting_root", "new_output_dir", "path_exists",
    "require_path", "write_text", "read_text", "app_key", "case_sensitive",
]
