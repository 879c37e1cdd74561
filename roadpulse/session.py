"""Session helpers and the shared work area.

Jobs that cut lineage or publish tables write below one shared folder: the
value of ``spark.checkpoint.dir`` read from the running session.  On a
cluster that folder must be set by the deployment (a shared file system or
object store).  Only a local-mode session without the setting gets a fresh
private folder, which is then recorded in the session so every later job of
the same session shares it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "roadpulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    UTC session time, adaptive execution with skew-join handling, and the UI
    switched off for batch runs.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and published tables of this session.

    ``spark.checkpoint.dir`` is a static setting: it is read, never changed.
    Without it, a local-mode session gets a fresh private checkpoint folder
    via ``setCheckpointDir``, which later calls find again.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for "
                "checkpoints and published tables")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work area."""
    return "/".join([work_root(spark), "roadpulse", *parts])


def source_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Stable short digest of input files (path, size, modification time) on any file system.

    Used to key materialised tables so a changed input is never served a stale
    derived table.
    """
    h = hashlib.sha1()
    for p in paths:
        h.update(p.encode())
        fs, jpath = _hadoop_fs(spark, p)
        if not fs.exists(jpath):
            continue
        files, found = fs.listFiles(jpath, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
        h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small marker file in one step.

    The text goes to a hidden file that is then renamed, so a stopped run
    leaves either the old marker or the new one, never an empty one.
    """
    folder, name = path.rsplit("/", 1)
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex[:8]}"
    fs, source = _hadoop_fs(spark, hidden)
    out = fs.create(source, True)
    out.write(bytearray(text.encode()))
    out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = fs.makeQualified(hadoop.Path(path))
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(target.toUri(), fs.getConf())
    files.rename(fs.makeQualified(source), target, options)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder, hidden ones left out; none if it does not exist."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = (str(s.getPath().getName()) for s in fs.listStatus(jpath))
    return sorted(n for n in names if not n.startswith("."))


def materialize(df, spark: SparkSession, name: str, key: str) -> DataFrame:
    """Write ``df`` once as Parquet under the work area and read it back.

    The table is written to a fresh attempt folder below
    ``<work>/roadpulse/tables/<name>/<key>``; only after the write succeeds is
    a ``_COMMITTED`` marker naming that attempt written.  A rerun with the
    same key reuses the committed attempt, and an interrupted write is never
    read.  Reading the written table back cuts the lineage.  ``df`` may be a
    zero-argument callable, so that the plan is only built when needed.
    """
    base = work_path(spark, "tables", name, key)
    committed = read_marker(spark, base + "/_COMMITTED")
    if committed:
        return spark.read.parquet(f"{base}/{committed.strip()}")
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    if callable(df):
        df = df()
    df.write.parquet(f"{base}/{attempt}")
    write_marker(spark, base + "/_COMMITTED", attempt)
    return spark.read.parquet(f"{base}/{attempt}")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (never reused, never cleared)."""
    return work_path(spark, "runs", job, uuid.uuid4().hex[:12])


def in_parallel(jobs: list[Callable], at_once: int = 8) -> list:
    """Results of jobs that Spark runs side by side, in the order given.

    Model fits are long chains of short stages; several at once keep a cluster busy.
    """
    if not jobs:
        return []
    with_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPool(min(at_once, len(jobs))) as pool:
        return pool.map(lambda job: job(), [with_properties(job) for job in jobs], chunksize=1)
