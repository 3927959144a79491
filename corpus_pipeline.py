"""From raw documents to training tokens: language filter, de-duplication, decontamination, tokenisation.

Each stage takes the session, the documents that the stage before kept, and the
data folder. All but the last return documents again, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import bpe, decontaminate, language_id, passages, simhash
from ticklake.llm.arrow_text import SPACED
from ticklake.llm.components import written
from ticklake.sources.tables import table


def _plain(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` under neutral column names, which no result can clash with, and those of the id and the text."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("doc_id")], names[docs.columns.index("text")]


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a ``key`` that only repeated rows share: the id and a hash of the text."""
    plain, id, text = _plain(docs)
    return plain.withColumn("key", F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("code"))), text


def _retold(docs: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """The documents with the texts in ``shorter``; those that lost all their words go."""
    names = found.columns[:len(docs.columns)]
    changed = ~F.col("shorter").eqNullSafe(F.col(text))
    made = {text: F.col("shorter")}
    if "n_chars" in docs.columns:
        chars = names[docs.columns.index("n_chars")]
        made[chars] = F.when(changed, F.char_length("shorter")).otherwise(F.col(chars)).cast(found.schema[chars].dataType)
    return found.where(~changed | F.col("shorter").rlike(r"[^\s]")).select(
        *[made.get(c, F.col(c)).alias(c) for c in names]).toDF(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labelled documents teach; texts without letters go. Without labels all stay."""
    model = language_id.train(docs)
    if not model.languages:
        return docs
    plain, _, text = _plain(docs)
    return language_id.in_known_language(plain, model, text, plain.columns).where("known").drop("known").toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; of repeated rows one stays."""
    keyed, text = _keyed(docs)
    groups = simhash.near_duplicates(keyed, id="key", text=text, shingle=4, max_bits=4)
    kept = groups.where("key = component_id").select("key").distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).drop("key").toDF(*docs.columns)


def passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that a document with a smaller id holds."""
    keyed, text = _keyed(docs)
    shared = passages.repeated_passages(keyed, id="key", text=text).where(F.size("removed") > 0).select("key", "removed")
    joined = keyed.join(shared, "key", "left").drop("key")
    found = decontaminate.without_ranges(joined, text, "removed", joined.columns[:-1], "shorter", SPACED)
    return _retold(docs, found, text)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of ten words or more that the benchmark holds."""
    plain, _, text = _plain(docs)
    hits = decontaminate.benchmark_hits(plain, table(spark, sf_dir, "benchmark"), text, plain.columns)
    return _retold(docs, decontaminate.without_ranges(hits, text, "ranges", plain.columns, "shorter"), text)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` of every document.

    ``intact`` says whether the ids decode to the bytes of the text again.
    """
    ranks = bpe.rank_file()
    decoded = bpe.decode_ids(bpe.encode_texts(docs, ranks, keep=["doc_id", "text"]), ranks)
    return decoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("shared_passages", passages_once),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; what each keeps is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
