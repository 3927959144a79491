"""Partitioned Parquet stores with key-based merge (upsert) rewriting only touched partitions.

Without a transactional table format a merge is: read the partitions the
incoming rows touch, combine them with the incoming rows by key, write the
result to a fresh staging folder, then replace exactly those partitions from
the staging copy (dynamic partition overwrite). Untouched partitions are never
read or written, and merging the same rows again changes nothing.

While partitions are replaced, a note in the store names the staging copy. If the
replacement is cut short, the next merge finds the note and completes it first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake.session import scratch_path
from ticklake.sources.tables import read_partitioned, write_partitioned

#: Touched partitions that a merge names one by one; beyond that it finds them by a join.
MOST_NAMED = 1000
#: The note of a merge under way; readers of the store skip names that begin like this.
NOTE = "_merging"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def store_exists(spark: SparkSession, path: str) -> bool:
    fs, found = file_system(spark, path)
    return fs.exists(found)


def _note(spark: SparkSession, path: str, staging: str) -> None:
    """Notes in the store which staging copy is replacing its partitions; an empty text means none."""
    fs, note = file_system(spark, f"{path}/{NOTE}")
    out = fs.create(note, True)
    out.write(bytearray(staging.encode()))
    out.close()


def _replace(spark: SparkSession, path: str, staging: str, schema: StructType, partition_by: list[str]) -> None:
    _note(spark, path, staging)
    write_partitioned(read_partitioned(spark, staging, schema), path, partition_by)
    _note(spark, path, "")


def finish_merge(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> bool:
    """Completes a merge that was cut short while it replaced partitions; says whether there was one."""
    fs, note = file_system(spark, f"{path}/{NOTE}")
    if not fs.exists(note):
        return False
    text = fs.open(note)
    staging = bytes(text.readAllBytes()).decode()
    text.close()
    if staging:
        _replace(spark, path, staging, schema, partition_by)
    return bool(staging)


def merge_into(spark: SparkSession, path: str, incoming: DataFrame, keys: list[str], partition_by: list[str],
               prefer_incoming: bool = True) -> DataFrame:
    """Upserts ``incoming`` into the store at ``path`` by ``keys``; returns the store read back.

    Rows with equal keys collapse to one: the incoming row when
    ``prefer_incoming``, otherwise any (for stores whose copies are identical).
    ``partition_by`` must be a subset of ``keys``.
    """
    incoming = incoming.dropDuplicates(keys)
    schema = incoming.schema
    if not store_exists(spark, path):
        write_partitioned(incoming, path, partition_by)
        return read_partitioned(spark, path, schema)
    finish_merge(spark, path, schema, partition_by)
    touched = incoming.select(*partition_by).distinct()
    current = read_partitioned(spark, path, schema).join(touched, partition_by, "left_semi")
    few = touched.limit(MOST_NAMED + 1).collect()
    if len(few) <= MOST_NAMED:  # named in the filter, so that the scan leaves out all other folders
        named = {c: {row[c] for row in few} - {None} for c in partition_by if all(row[c] is not None for row in few)}
        current = read_partitioned(spark, path, schema, where=named).join(touched, partition_by, "left_semi")
    cols = incoming.columns
    current = current.select(*cols)
    if prefer_incoming:
        kept = current.join(incoming.select(*keys), keys, "left_anti")
        merged = kept.unionByName(incoming)
    else:
        merged = current.unionByName(incoming).dropDuplicates(keys)
    staging = scratch_path(spark, "merge-staging")
    write_partitioned(merged, staging, partition_by)
    _replace(spark, path, staging, merged.schema, partition_by)
    fs, made = file_system(spark, staging)  # a fresh folder of this merge; a failed merge leaves it for repair
    fs.delete(made, True)
    return read_partitioned(spark, path, schema)


def default_store(spark: SparkSession, name: str) -> str:
    """A fresh store location for one run under the shared checkpoint folder."""
    return os.path.join(scratch_path(spark, name), name)
