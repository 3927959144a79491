"""The document operations applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import (
    bpe,
    collocations,
    decontaminate,
    divergence,
    language_id,
    licences,
    neighbours,
    neural_lm,
    passages,
    simhash,
    toxicity,
    vectors,
)
from ticklake.sources.tables import table


def in_fold(folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from: one of ``folds`` by its id's checksum."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = table(spark, data_dir, "documents")
    found = language_id.detect(docs, language_id.train(docs.where(~in_fold(5))))
    return found.select("doc_id", in_fold(5).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of the documents."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    found = toxicity.rate(docs, toxicity.train(docs, labels.where(~in_fold(5))))
    return found.select("doc_id", in_fold(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document: words hit and the items they come from."""
    found = decontaminate.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = F.aggregate("ranges", F.lit(0), lambda n, r: n + r["end"] - r["start"]).cast("long")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages with others, where these stand and which of them an earlier document holds."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding: equal labels, cosine of 0.93 or more."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"), cosine=0.93)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a known licence or licence notice."""
    return licences.licensed(table(spark, data_dir, "documents"), licences.known_licences(spark))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of the documents is held out from learning."""
    docs = table(spark, data_dir, "documents").withColumn("learned", ~in_fold(10))
    return neural_lm.score(docs, "learned").select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded bytes."""
    ranks = bpe.rank_file()
    encoded = bpe.encode_texts(table(spark, data_dir, "documents"), ranks)
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set a source apart."""
    return divergence.divergence(table(spark, data_dir, "documents"), least_docs=30, top=50)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two to five words that stand together more often than chance, the first 2,000 of each language."""
    return collocations.collocations(table(spark, data_dir, "documents"), least=100, top=2000)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, top=20)
