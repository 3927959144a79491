"""Word statistics, phrases and nearest vectors against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.llm import collocations, divergence, neighbours


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_divergence(rows, least, top):
    found, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        found[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least]
        own = {s: c for (x, s), c in found.items() if x == lang}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for w in kept}
        whole, parts = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        for s, p in parts.items():
            pairs = [(sum(abs(p[w] - q[w]) for w in kept), t) for t, q in parts.items() if t != s]
            terms = [(p[w] - whole[w], w) for w in kept if own[s][w] and p[w] > whole[w]]
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("least", [1, 4, 1000])
def test_sources_differ_as_by_brute_force(spark, odd_docs, monkeypatch, least):
    monkeypatch.setattr(divergence, "POSTINGS", 50)
    monkeypatch.setattr(divergence, "PAIRS", 4)
    several = F.when(F.length("text") % 3 == 0, F.concat("source", F.lit("2"))).when(F.length("text") % 3 == 1, "é").otherwise(F.col("source"))
    docs = odd_docs.withColumn("source", several)
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    assert {tuple(r) for r in divergence.divergence(docs, least, 5).collect()} == expected_divergence(rows, least, 5)


def test_words_of_one_letter_stay_apart_in_every_text_and_source(spark):
    rows = [(f"{chr(97 + i % 26)} {chr(97 + i // 7 % 26)}", "en", f"s{i % 120}") for i in range(240)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").coalesce(1)
    assert {tuple(r) for r in divergence.divergence(docs, 1, 5).collect()} == expected_divergence(rows, 1, 5)


def expected_phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(" ".join(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = set()
    for lang, n in total.items():
        f = counts[lang]
        often = {p: a for p, a in f.items() if " " in p and a >= least}
        inside = {" ".join(w[i:i + m]) for p, a in often.items() for w in [p.split(" ")] for m in range(2, len(w))
                  for i in range(len(w) - m + 1) if a >= f[" ".join(w[i:i + m])]}
        ranked = []
        for p, a in often.items():
            w = p.split(" ")
            sides = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, k = min((1000 * a * n // (x * y), k) for k, (x, y) in enumerate(sides))
            if p not in inside:
                ranked.append((-score, -a, p.encode(), *sides[k]))
        for i, (score, a, p, x, y) in enumerate(sorted(ranked)[:top]):
            out.add((lang, i + 1, p.decode(), -a, x, y, n, -score))
    return out


@pytest.mark.parametrize(("shard", "least"), [(1 << 22, 6), (300, 6), (20, 3)])
def test_phrases_equal_those_counted_in_one_place(spark, odd_docs, monkeypatch, shard, least):
    monkeypatch.setattr(collocations, "SHARD", shard)
    monkeypatch.setattr(collocations, "PHRASES", shard)
    more = [(i, text, lang) for i in range(4) for text, lang in (
        ("New York,new york  new\tyork city! The end of the", "en"), ("a a a a a a b. A a", "en"), ("ein Haus am See\nein Haus am See; ja", None), (" .,", "de"))]
    docs = odd_docs.select("doc_id", "text", "lang").union(spark.createDataFrame(more, "doc_id long, text string, lang string")).repartition(4)
    rows = [(r.text, r.lang) for r in docs.collect()]
    found = {tuple(r) for r in collocations.collocations(docs, least, 40).collect()}
    assert found == expected_phrases(rows, least, 40)
    assert any(r[0] == "und" for r in found)


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST", 100)
    monkeypatch.setattr(neighbours, "TOGETHER", 60)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 20))
    vectors = [list(map(float, centres[i % 12] + 0.3 * draw.standard_normal(20) * (1 + i % 3))) for i in range(900)]
    vectors += [vectors[0]] * 120 + [[2 * x for x in vectors[5]]]
    odd = [None, [], [0.0] * 20, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0], [2.0, 1.0], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)] + [(None, vectors[1], "x"), (3, vectors[3], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(5)
    found = defaultdict(list)
    for r in sorted(neighbours.nearest(table, F.col("vec_id") % 4 == 0, top=10).collect()):
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    every, short = np.array(vectors), {len(vectors) + 6: [1.0, 2.0], len(vectors) + 7: [2.0, 1.0], len(vectors) + 8: [1.0, 2.0]}
    kept = total = 0
    for query in range(0, len(vectors), 4):
        score = every @ every[query]
        best = [i for i in np.lexsort((np.arange(len(every)), -score.round(9))) if i != query][:10]
        own = found.pop(query)
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], [score[i] for _, i, _ in own])
        kept, total = kept + len({i for _, i, _ in own} & set(best)), total + 10
    assert kept / total > 0.95
    for query, answers in found.items():
        expected = sorted((-np.dot(v, short[query]), i) for i, v in short.items() if i != query)
        assert [(rank, i) for rank, i, _ in answers] == [(k + 1, i) for k, (_, i) in enumerate(expected)]
    assert set(found) == {i for i in short if i % 4 == 0}


def test_empty_tables_give_no_rows(spark, odd_docs):
    none = odd_docs.where("false")
    assert divergence.divergence(none).collect() == [] == collocations.collocations(none).collect()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.lit(True)).collect() == []
