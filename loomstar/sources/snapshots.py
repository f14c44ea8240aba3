"""Writing table snapshots and publishing them together.

Stock Parquet tables cannot be updated in place, so every job writes its tables into a new
run folder and publishes them by writing a commit marker last. Readers only trust folders
with a marker, so a job stopped half-way publishes nothing, and rerunning it overwrites the
unfinished folder with the same deterministic result. Folders live under the session's
shared checkpoint folder (`spark.checkpoint.dir`), which on a cluster is a distributed file
system visible to every executor.
"""

from __future__ import annotations

import hashlib
import json
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under: the session's `spark.checkpoint.dir`.

    On a local master without the setting, a fresh private folder is created and registered
    as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loomstar jobs")
        path = tempfile.mkdtemp(prefix="loomstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def input_tag(*parts: str) -> str:
    """Short stable tag naming a job's inputs, so runs over different inputs never share a folder."""
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:12]


def content_tag(spark: SparkSession, *paths: str) -> str:
    """Tag of the files now under `paths`: changes with any file's name, size or modification time.

    Spark lists the files; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("file")) \
        .agg(F.count("file"), F.sum("file")).first()
    return input_tag(*paths, *map(str, state))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path`, sorted; empty when `path` does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Overwrite `<folder>/<name>.parquet` with `df` and return the path."""
    path = f"{folder}/{name}.parquet"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, folder: str, meta: dict) -> None:
    """Publish a run folder: write its marker (one line of JSON) after all tables.

    The marker is written under a temporary name and renamed, so readers never see a
    half-written marker.
    """
    fs, final = _fs_path(spark, f"{folder}/{COMMIT_MARKER}")
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{COMMIT_MARKER}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps(meta, sort_keys=True, default=str).encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final):
        fs.delete(final, True)
    fs.rename(tmp, final)


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def read_commit(spark: SparkSession, folder: str) -> dict:
    fs, p = _fs_path(spark, f"{folder}/{COMMIT_MARKER}")
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return json.loads(bytes(data).decode("utf-8"))


def latest_committed(spark: SparkSession, base: str) -> str | None:
    """The newest committed run folder under `base` (folders are named to sort by time)."""
    for name in reversed(list_folders(spark, base)):
        folder = f"{base}/{name}"
        if is_committed(spark, folder):
            return folder
    return None
