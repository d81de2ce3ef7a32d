"""Session construction and the shared output folder.

Jobs that write tables (ingest, snapshots, model, reports) put them under one
root.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; the library never invents a machine-local path when
that setting exists.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

AS_OF = "2025-01-01 00:00:00"

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces shuffle
# partitions at run time; skew-join splitting keeps the hot patients from
# landing in one task; ANSI mode makes bad casts explicit (we use try_* forms).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "carepulse",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; the SparkContext's own checkpoint
    directory is used when that is what the cluster set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(jobs write their tables and streaming checkpoints there)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Root for written tables: ``out_dir`` if given, else under the checkpoint dir."""
    if out_dir:
        return out_dir.rstrip("/")
    return checkpoint_root(spark) + "/carepulse"


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other.

    Names sort by start time, so the newest completed run is the last one.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{output_root(spark, out_dir)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    p, fs = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Move a folder that the caller has written itself in this run."""
    p, fs = _fs(spark, path)
    target, _ = _fs(spark, to)
    fs.mkdirs(target.getParent())
    if not fs.rename(p, target):
        raise OSError(f"cannot move {path} to {to}")


def files_stamp(spark: SparkSession, paths: list[str]) -> str:
    """A digest of each table's size, number of files and time of change, which storage tells in two calls: other data, other stamp."""
    found = []
    for path in paths:
        p, fs = _fs(spark, path)
        all_files = fs.getContentSummary(p)
        found.append((all_files.getLength(), all_files.getFileCount(), fs.getFileStatus(p).getModificationTime()))
    return hashlib.sha1(repr(found).encode()).hexdigest()


def append_run(rows: DataFrame, table: str, run_id: str | None = None) -> DataFrame:
    """Add the rows of one run to a shared table, as its partition ``run_id`` (by default a new one), and read them back from there.

    A run that is repeated under the same id finds its partition complete and leaves it as it is, so the table holds one copy.
    """
    spark, path = rows.sparkSession, f"{table}/run_id={run_id or f'run-{uuid.uuid4().hex}'}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def latest_run(spark: SparkSession, job: str, out_dir: str | None = None, marker: str = "_SUCCESS") -> str | None:
    """The newest run folder of ``job`` that finished writing (holds ``marker``), or None."""
    root = f"{output_root(spark, out_dir)}/{job}"
    if not path_exists(spark, root):
        return None
    p, fs = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith("run-")),
        reverse=True)
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/{marker}")):
            return f"{root}/{name}"
    return None
