"""Writers for new table snapshots.

Parquet files cannot be changed in place, and overwriting a path that the
plan still reads deletes the input before it is consumed. Every writer here
therefore refuses a target that any input of the DataFrame lives under, and
balance-changing jobs write a complete new snapshot folder instead of
patching the old one. A job rerun with the same inputs writes the same
snapshot again with ``overwrite``, so a restart after a failure never applies
a request twice.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _norm(path: str) -> str:
    if "://" in path:
        scheme, rest = path.split("://", 1)
        return scheme + "://" + rest.rstrip("/")
    return os.path.abspath(path).rstrip("/")


def _input_paths(df: DataFrame) -> list[str]:
    try:
        files = df.inputFiles()
    except Exception:
        return []
    out = []
    for f in files:
        f = f[len("file:") :] if f.startswith("file:") else f
        out.append(_norm(f))
    return out


def check_target(df: DataFrame, target: str) -> None:
    """Raise if ``target`` contains, or lies inside, a file that ``df`` reads."""
    tgt = _norm(target)
    for src in _input_paths(df):
        if src == tgt or src.startswith(tgt + "/") or tgt.startswith(src + "/"):
            raise ValueError(f"refusing to write {target}: the plan reads {src}")


def write_table(df: DataFrame, target: str, partitions: int | None = None, folders_by: str | None = None) -> str:
    """Write ``df`` as Parquet at ``target``, replacing an earlier run's output there.

    With ``folders_by``, each value of that column gets a folder. Its rows are
    brought together first, so that folders hold few files; Spark splits the
    rows of a frequent value over several tasks.
    """
    check_target(df, target)
    out = df if partitions is None else df.repartition(partitions)
    if folders_by is None:
        out.write.mode("overwrite").option("compression", "zstd").parquet(target)
    else:
        rows = out.hint("rebalance", folders_by)
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy(folders_by).parquet(target)
    return target


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` names it (or the context's checkpoint directory).
    Where neither is set, the warehouse folder serves, which a cluster shares
    as well. A machine-local temporary folder is never used: other executors
    could not read it.
    """
    value = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return value.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path of this run for an intermediate table or file set."""
    return os.path.join(work_dir(spark), "ledgerline", "intermediate", f"{label}-{uuid.uuid4().hex}")


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, made by :func:`scratch_path`, when the application ends.

    Results are lazy, so an intermediate table has to outlive the call that
    wrote it.
    """
    target, store = _location(spark, path)
    store.deleteOnExit(target)


def materialize(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once under the work folder and return a DataFrame reading it back.

    Used where one intermediate feeds several branches of a plan: each branch
    then reads the written table instead of recomputing shuffles and joins,
    and the lineage of everything downstream starts at these files, which
    survive the loss of any executor. The table goes when the application ends.
    """
    spark = df.sparkSession
    target = scratch_path(spark, label)
    df.write.mode("errorifexists").option("compression", compression).parquet(target)
    remove_at_exit(spark, target)
    return spark.read.schema(df.schema).parquet(target)


def _location(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a failure to look raises."""
    target, store = _location(spark, path)
    return store.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file, not a folder."""
    target, store = _location(spark, path)
    return store.exists(target) and store.getFileStatus(target).isFile()


def input_state(spark: SparkSession, root: str) -> str:
    """A digest of the paths, sizes and times of all files under ``root``."""
    target, store = _location(spark, root)
    files, found = store.listFiles(target, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def commit_once(
    spark: SparkSession, out: str, tables: Callable[[], dict[str, DataFrame | Callable]], folders_by: str | None = None
) -> dict[str, DataFrame]:
    """Write what ``tables`` returns under ``out`` once, then serve it from there.

    A run that stopped part-way is simply written again (``overwrite``). One
    that finished leaves a ``_schemas`` marker; a rerun then returns the
    stored result without computing anything or applying requests a second
    time. ``out`` must be another folder for other inputs, see :func:`input_state`.

    A table may also be a function of the tables before it, which it then reads from ``out``.

    ``folders_by`` names a column whose values get a folder each within a table.
    """
    marker = os.path.join(out, "_schemas")
    if not path_exists(spark, os.path.join(marker, "_SUCCESS")):
        written = {}
        for name, made in tables().items():
            df = made(written) if callable(made) else made
            target = write_table(df, os.path.join(out, name), folders_by=folders_by)
            written[name] = spark.read.schema(df.schema).parquet(target)
        schemas = [(name, df.schema.json()) for name, df in written.items()]
        spark.createDataFrame(schemas, "name string, schema string").coalesce(1).write.mode("overwrite").json(marker)
    stored = spark.read.schema("name string, schema string").json(marker).collect()
    return {
        row["name"]: spark.read.schema(StructType.fromJson(json.loads(row["schema"]))).parquet(os.path.join(out, row["name"]))
        for row in stored
    }
