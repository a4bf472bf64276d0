"""Where jobs write: new table versions, quarantines and stream state.

Writes never overwrite a location that the same plan reads; each output goes
to a fresh directory named by what produced it (a run, a batch id), so a retry
rewrites the same directory and a reader never sees a half-written table.  The
root is the cluster's shared ``spark.checkpoint.dir`` unless a caller names one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: The setting for how large a table may be that a join sends whole to every executor, and the most that written steps allow.
BROADCAST_LIMIT, SMALL_TABLE = "spark.sql.autoBroadcastJoinThreshold", 1 << 20


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder for job output: ``root`` if given, else the checkpoint folder."""
    if root:
        return root.rstrip("/")
    # The context's folder is a unique sub-folder of spark.checkpoint.dir for
    # this application, so outputs of another application are never mistaken
    # for this one's.  Resuming across applications takes an explicit root.
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    raise RuntimeError(
        "No output location: pass one, or set spark.checkpoint.dir to a shared folder")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def claim(spark: SparkSession, out: str, identity: str) -> None:
    """Bind an output folder to what it is made of; refuse one that holds something else."""
    mark = f"_OF-{hashlib.sha1(identity.encode()).hexdigest()[:16]}"
    held = [d for d in list_dirs(spark, out) if d.startswith("_OF-")]
    if held and held != [mark]:
        raise ValueError(f"{out} holds the output of other inputs or another run; name a new folder")
    fs, jpath = _fs(spark, f"{out.rstrip('/')}/{mark}")
    fs.mkdirs(jpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Joins of queries that start inside broadcast lookups such as the runs, but no customers, orders or pages.

    A broadcast table passes through the driver.  A job of many joins would send it many tables
    just below the usual limit.  A session's own lower limit holds.
    """
    before = spark.conf.get(BROADCAST_LIMIT)
    lower = not before.startswith("-") and spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) > SMALL_TABLE
    if lower:
        spark.conf.set(BROADCAST_LIMIT, str(SMALL_TABLE))
    try:
        yield
    finally:
        if lower:
            spark.conf.set(BROADCAST_LIMIT, before)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` to ``path`` (replacing an earlier attempt there) and return it."""
    with small_broadcasts(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return path


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                mode: str = "append") -> None:
    """Copy a table to a relational database for BI tools that connect there."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def write_marker(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as complete by writing an empty ``_COMMITTED`` directory."""
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_COMMITTED"))


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_COMMITTED")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the input files' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    parts = []
    for p in paths:
        fs, jpath = _fs(spark, p)
        if not fs.exists(jpath):
            parts.append(f"{p}:absent")
            continue
        files = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(jpath))
        for f in files:
            it = fs.listFiles(f, True)
            while it.hasNext():
                st = it.next()
                parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def derived_table(spark: SparkSession, name: str, inputs: list[str], build) -> DataFrame:
    """A table derived from ``inputs``, written once per application and reused.

    The location is named by a fingerprint of the input files, so changed
    inputs give a new table; ``build()`` returns the DataFrame to write.  Every
    attempt has a folder of its own: jobs that need the table at the same time may build it
    twice, but never remove what another one reads.  With no
    work folder configured the DataFrame is returned unmaterialised.
    """
    try:
        root = work_root(spark)
    except RuntimeError:
        return build()
    folder = f"{root}/orderlake-derived/{name}-{fingerprint(spark, inputs)}"
    path = next((f"{folder}/{d}" for d in sorted(list_dirs(spark, folder)) if committed(spark, f"{folder}/{d}")), None)
    if path is None:
        path = write_parquet(build(), f"{folder}/{uuid.uuid4().hex}")
        write_marker(spark, path)
    return spark.read.parquet(path)
