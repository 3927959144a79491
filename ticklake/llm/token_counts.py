"""Running token totals, kept current by signed changes instead of recounts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.sources.store import file_system

KEYS = ["source", "lang", "tokenizer"]
#: The mark of a whole attempt; readers of Parquet folders skip names that begin like this.
WHOLE = "_whole"


def commit(changes: DataFrame, store: str, batch: str) -> None:
    """Adds a batch of changes to the rollup at ``store``; committing a batch again has no effect on the totals.

    ``changes`` has the ``KEYS``, ``was`` (tokens counted before, null for a new
    document) and ``now`` (null for a deleted one); a revised count has both. No changes leave the totals as they are. Only
    their sums by key are stored, under a name of their own for each attempt. An attempt is marked once it is whole.
    """
    gone, here = F.col("was").isNotNull().cast("long"), F.col("now").isNotNull().cast("long")
    deltas = changes.groupBy(*KEYS).agg(
        F.sum(here - gone).alias("n_docs"), F.sum(F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))).cast("long").alias("n_tokens"))
    path = f"{store}/batch={batch}/attempt={uuid.uuid4().hex}"
    deltas.write.parquet(path)
    files, mark = file_system(changes.sparkSession, f"{path}/{WHOLE}")
    files.create(mark).close()


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all batches, one whole attempt of each.

    Attempts cut short are ignored. Null keys are a group of their own; groups without documents and tokens are
    left out, and a store without batches has none.
    """
    schema = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
    files, marks = file_system(spark, f"{store}/batch=*/attempt=*/{WHOLE}")
    chosen = {}
    for found in files.globStatus(marks) or []:
        path = found.getPath().getParent()
        chosen[path.getParent().getName()] = min(path.toString(), chosen.get(path.getParent().getName(), path.toString()))
    deltas = spark.read.schema(schema).parquet(*chosen.values()) if chosen else spark.createDataFrame([], schema)
    return deltas.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs != 0 or n_tokens != 0")
