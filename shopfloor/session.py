"""Session construction and the shared work folder.

Jobs that must cut lineage, keep streaming progress or stage files write
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
is shared by every executor (HDFS, object store, NFS), so a lost executor
never takes staged data with it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Stands in for the setting above, which Spark fixes when a session starts.
WORK_KEY = "shopfloor.work.dir"


def build_session(master: str | None = None, app_name: str = "shopfloor",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle
    partitions at run time, and splits skewed ones; RocksDB keeps streaming
    state off the JVM heap so de-duplication state can grow with the data.
    Python call-site capture is off: it costs several JVM round trips per
    DataFrame call while plans are built.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Read from ``spark.checkpoint.dir``.  A session without that setting uses
    ``shopfloor.work.dir``, and failing that, and only with a local master, a
    folder under the warehouse directory.  The folder is registered for
    ``DataFrame.checkpoint`` unless the SparkContext has one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.conf.get(WORK_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"Set {_CHECKPOINT_KEY} to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "shopfloor", *parts])


def input_tag(*paths: str) -> str:
    """Short stable tag naming a set of inputs, used to key work folders."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read the staged files instead of
    replaying the plan, and a lost executor loses nothing because the
    files live on shared storage.  Each call writes a fresh folder.
    """
    spark = df.sparkSession
    path = work_path(spark, "staged", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def files_version(spark: SparkSession, path: str) -> str:
    """Changes when a file under ``path`` is added, removed or replaced.

    Only names, sizes and times are read, by Spark's own file listing.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return input_tag(path, *map(str, state))


def stored_table(spark: SparkSession, name: str, version: str, build: Callable[[], DataFrame],
                 partition_by: Sequence[str] = (), schema: StructType | None = None) -> DataFrame:
    """The table that ``build`` returned when it was first called for this name and version.

    It is kept as Parquet in the shared folder and serves every later session.
    Each build writes a folder of its own, and only finished ones are read, so
    sessions that build at the same time, or fail, do not disturb each other.
    ``partition_by`` names columns whose values get folders of their own; it needs
    the ``schema``, since an empty table then has no file to read it from.
    """
    folder = work_path(spark, "stored", f"{name}-{version}")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = sorted(str(s.getPath().getParent()) for s in files.globStatus(hadoop.Path(folder, "*/_SUCCESS")) or ())
    if not finished:
        finished = [f"{folder}/{uuid.uuid4().hex}"]
        build().write.partitionBy(*partition_by).parquet(finished[0])
    return (spark.read.schema(schema) if schema else spark.read).parquet(finished[0])
