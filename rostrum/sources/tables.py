"""Reading raw inputs with explicit schemas.

Every input lives as ``<base>/<name>.parquet`` (a file or a folder of part files).  Reading with
the declared schema keeps column pruning and filter pushdown intact and never triggers schema
inference over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rostrum.schemas import TABLE_SCHEMAS
from rostrum.session import is_dir


def input_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``base`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(input_path(base, name))


def read_inputs(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, base, n) for n in names]


def stream_input(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a file stream with its declared schema.

    New part files dropped into the folder become new micro-batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = input_path(base, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))


def read_documents(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a document collection exported as Parquet or JSON lines with an explicit schema.

    No inference pass over the data; JSON records that do not fit the schema fail the read.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.format(fmt).load(path)


def read_html_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored pages kept as one file per page: ``(page_id, url, fetched_at, status, html)``.

    The file path stands in for the URL and its hash for the page id; every stored file counts as
    a successful fetch at its modification time.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("html"),
    )
    return files.select(
        F.xxhash64("url").alias("page_id"), "url", "fetched_at", F.lit(200).alias("status"), "html"
    )
