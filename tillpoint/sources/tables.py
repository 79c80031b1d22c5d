"""Reading the loyalty system's exported tables.

Each table is one Parquet dataset named `<name>.parquet` inside a data folder.
Reads are lazy: Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLE_NAMES = (
    "members",
    "purchases",
    "member_updates",
    "upload_lines",
    "postal_areas",
    "customer",
    "orders",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one exported table."""
    return spark.read.parquet(table_path(data_dir, name))


#: Bytes of new files that a micro batch takes, unless the caller counts files.
BATCH_BYTES = 1024**3


def stream_parquet(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """Read Parquet files as a stream, so many files a batch, or as many as make `BATCH_BYTES`.

    A batch costs several seconds however little it holds, so a folder of very many
    small files should be cut by size.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
