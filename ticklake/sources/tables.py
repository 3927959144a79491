"""Reading delivered tick files and the stored bar, feature and tick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ticklake.schema import RAW_TICK_COLUMNS, RAW_TICK_HEADERS, RAW_TICK_SCHEMA


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder (``{data_dir}/{name}.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tick_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered tick CSV files (a file, folder or glob) with the fixed 12-column layout.

    Codes, dates and times stay text; a price or volume that is no number comes
    back null, so that validation sets the row aside. A file whose header differs
    from the delivered one, or a line with another number of fields, fails the
    read. Columns come back with snake-case names.
    """
    as_text = StructType([StructField(h, StringType()) for h in RAW_TICK_HEADERS])
    df = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
        .toDF(*RAW_TICK_COLUMNS)
    )
    return df.select(*[F.btrim(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != StringType() else F.col(f.name)
                       for f in RAW_TICK_SCHEMA])


def read_raw_ticks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw ticks from Parquet or CSV; fails unless the 12 delivered columns are present."""
    df = read_tick_csv(spark, path) if fmt == "csv" else spark.read.parquet(path)
    if df.columns != RAW_TICK_COLUMNS:
        raise ValueError(f"tick files have columns {df.columns}, expected {RAW_TICK_COLUMNS}")
    return df


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite", together: bool = False):
    """Writes ``df`` partitioned by ``by``; with dynamic overwrite only the partitions present are replaced.

    Returns the written schema: read the table back with it (``read_partitioned``)
    so partition columns keep their type instead of being inferred from folder
    names (an issue code like ``01230`` must stay text). Rows are first brought
    together by partition, so that the number of files follows the data; large partitions are split again. Rows that lie
    ``together`` already, so that few tasks hold rows of the same partition, are written as they are, without an exchange.
    """
    rows = df if together else df.hint("rebalance", *[F.col(c) for c in by])
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    return df.schema


def read_partitioned(spark: SparkSession, path: str, schema=None, where: dict | None = None) -> DataFrame:
    """Reads a partitioned table; ``where`` (column -> values) prunes partitions before any file is opened."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for col, values in (where or {}).items():
        df = df.where(F.col(col).isin(list(values)))
    return df
