"""Whole results of document operations against brute-force versions, on odd rows and on empty tables."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ticklake.llm import bpe, decontaminate, language_id, licences, neural_lm, passages, simhash, token_counts, toxicity, vectors

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile("[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_hits_equal_a_search_word_by_word(spark, odd_docs, told):
    pieces = [told[i][1].split()[i:i + size] for i, size in ((0, 30), (3, 10), (8, 9), (9, 14), (20, 2))]
    items = [(f"i{i}", " - ".join(p).upper()) for i, p in enumerate(pieces)]
    items += [("i0", items[0][1]), ("copy", items[1][1]), ("none", None), ("blank", " !"), (None, "some words without"), ("absent", "no such passage")]
    found = decontaminate.benchmark_hits(odd_docs, spark.createDataFrame(items, "item_id string, text string"), keep=["doc_id", "text"])
    windows = {}
    for item, text in items:
        own = WORD.findall(lower(text))
        for k in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(item or "")
    for row in found.collect():
        own, hit, which = WORD.findall(lower(row.text)), set(), set()
        for window, of in windows.items():
            for k in range(len(own) - len(window) + 1):
                if own[k] == window[0] and tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    which |= of
        assert row.n_words == len(own) and sorted(row["items"]) == sorted(which)
        assert {k for r in row.ranges for k in range(r.start, r.end)} == hit


def test_fingerprints_equal_a_count_of_bits(spark, odd_docs):
    found = simhash.near_duplicates(odd_docs, shingle=4, max_bits=4)
    prints = {}
    for row in odd_docs.select("doc_id", "text").collect():
        own = SPACED.findall(lower(row.text))
        shingles = [" ".join(own[k:k + 4]) for k in range(max(len(own) - 3, 1))] if own else []
        codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))
        prints.setdefault(row.doc_id, set()).add(f"{bits:016x}")
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(prints) and all(r.fingerprint in prints[r.doc_id] for r in rows)


def test_toxicity_is_learned_from_labelled_rows_of_a_table(spark, odd_docs, told):
    marked = F.when(F.col("doc_id") % 2 == 0, F.concat(F.lit("idiot moron "), "text", F.lit(" moron idiot"))).otherwise(F.col("text"))
    docs = odd_docs.withColumn("text", marked)
    labels = [(i, 1 - i % 2) for i in range(len(told)) if i % 5] + [(2, 1), (101, 0), (102, None), (None, 1), (999, 1)]
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = toxicity.rate(docs, model, keep=["doc_id", "text"]).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id is not None and r.doc_id < len(told) and r.doc_id % 5 == 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held]) > 0.8
    assert all(r.score < 0.5 for r in rows if not (r.text or "").strip())


def test_licences_are_found_among_odd_rows(spark, odd_docs):
    known = licences.known_licences(spark, [("Own-1.0", "You may use this licence text freely.")])
    more = spark.createDataFrame([(7, "Before it.\nYOU may use this license\ntext, freely\nand after"), (None, "You may use this licence text freely.")],
                                 "doc_id long, text string")
    found = licences.licensed(odd_docs.select("doc_id", "text").unionByName(more), known).collect()
    assert {(r.doc_id, tuple(r.licences), r.whole_text) for r in found} == {(7, ("Own-1.0",), False), (None, ("Own-1.0",), True)}


def test_empty_tables_give_no_rows(spark, odd_docs, tmp_path):
    none, ranks = odd_docs.where("false"), bpe.rank_file()
    items = spark.createDataFrame([], "item_id string, text string")
    model = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    results = [
        licences.licensed(none, licences.known_licences(spark)), toxicity.rate(none, model), decontaminate.benchmark_hits(none, items),
        simhash.near_duplicates(none, shingle=4, max_bits=4), passages.repeated_passages(none),
        vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label string")),
        bpe.decode_ids(bpe.encode_texts(none, ranks), ranks), neural_lm.score(none.withColumn("learned", F.lit(True)), "learned"),
        language_id.detect(none, language_id.train(none)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    changes = spark.createDataFrame([], "source string, lang string, tokenizer string, was long, now long")
    token_counts.commit(changes, str(tmp_path), "1")
    assert token_counts.totals(spark, str(tmp_path)).count() == 0
