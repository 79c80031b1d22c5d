"""Session settings and the shared working folder.

Jobs that persist tables or cut lineage write under one shared folder: the
`tillpoint.workspace` setting when present, otherwise a `tillpoint` folder
inside the cluster's `spark.checkpoint.dir`.  Nothing here invents a local
folder on a cluster; `build_session` only fills in a checkpoint folder when the
caller passes one and the session has none (as tests do).
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes (broadcast only when the measured side is
# small, split skewed join partitions), and timestamps are read without zone
# shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "tillpoint",
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible folder under which jobs keep their tables and state."""
    explicit = spark.conf.get("tillpoint.workspace", None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (or tillpoint.workspace) to a folder every executor can reach"
        )
    return base.rstrip("/") + "/tillpoint"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at spark.checkpoint.dir when the context has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            sc.setCheckpointDir(base)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder (survives lost executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session says otherwise.

    Their state then takes a bounded share of memory, however many keys it has.
    """
    added = {key: value for key, value in STATE_ON_DISK.items() if spark.conf.get(key, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def ship_by_value(module_name: str) -> None:
    """Serialise functions of `module_name` by value when they run on executors.

    Pandas UDFs and `mapInPandas` functions defined in this package then reach
    the Python workers without the package being installed on every node.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
