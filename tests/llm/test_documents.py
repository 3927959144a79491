"""Document operations against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ticklake.llm import arrow_text, bpe, decontaminate, language_id, licences, neural_lm, passages, simhash, token_counts, toxicity, vectors
from ticklake.llm.components import components, written
from ticklake.llm.fm_index import FmIndex

SPACED = re.compile("[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_codes_and_hashes_equal_those_of_single_words():
    texts = [None, "", " ", "A b\tc\nÉ x", "x" * 300_000 + " y", "\x00a a"] * 2
    for size in (1 << 20, 40):
        codes = {}
        for block in arrow_text.blocks(pa.array(texts), size):
            found = arrow_text.words(block, arrow_text.SPACED)
            own = [block.data[a:b].tobytes() for a, b in zip(found.start, found.end)]
            assert own == [w.encode() for t in texts[block.first:block.first + block.rows] for w in SPACED.findall(lower(t))]
            assert [int(h) for h in arrow_text.xxh64(block.data, found.start, found.end, 42)] == [xxhash.xxh64_intdigest(w, 42) for w in own]
            assert all(codes.setdefault(w, c) == c for w, c in zip(own, arrow_text.word_codes(block, found)))
        assert len(set(codes.values())) == len(codes)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 200)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}


def test_close_fingerprints_are_joined_as_by_brute_force(spark):
    draw = random.Random(1)
    base = [draw.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << i for i in draw.sample(range(64), draw.randint(0, 5))) for b in base for _ in range(25)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    group = {p: p for p in signed}
    for _ in range(12):
        group = {p: min(group[q] for q in signed if ((p ^ q) & (2**64 - 1)).bit_count() <= 4) for p in signed}
    found = dict(components(simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), 4)).collect())
    assert {p: found.get(p, p) for p in signed} == group


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(3)
    text = np.append(draw.integers(0, 4, 500), 0)
    phrases = np.array([[a, b, c] for a in range(4) for b in range(1, 4) for c in range(1, 4)])
    which, at = FmIndex(text).search(phrases, (phrases > 0).sum(axis=1))
    want = {(i, k) for i, p in enumerate(phrases) for k in range(len(text)) for own in [p[p > 0]] if text[k:k + len(own)].tolist() == own.tolist()}
    assert set(zip(which.tolist(), at.tolist())) == want


def test_benchmark_hits_and_removal(spark, told):
    passage = " ".join(f"Item{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{told[0][1]}, {passage}! {told[1][1]}"), (2, told[2][1]), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage.upper()), (8, None), (None, "short one"), (9, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, items, keep=["doc_id", "text"]).collect()}
    assert [(r.start, r.end) for r in found[1].ranges] == [(60, 72)] and found[1]["items"] == ["7"]
    assert not found[2].ranges and found[3].n_words == 0
    hits = decontaminate.benchmark_hits(docs, items, keep=["doc_id", "text"])
    cut = {r.doc_id: r.shorter for r in decontaminate.without_ranges(hits, "text", "ranges", ["doc_id"], "shorter").collect()}
    assert cut[1] == f"{told[0][1]}, ! {told[1][1]}" and cut[2] == told[2][1] and cut[3] is None


def test_shared_passages_are_found_wherever_they_stand(spark):
    draw = random.Random(2)
    text = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    shared, rows = text(55), []
    for i in range(40):
        own = text(90).split()
        rows.append((i, " ".join([*own[:i], *([shared] if i % 4 == 0 else []), *own[i:]])))
    found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == set(range(0, 40, 4)) and not found[0].removed and all(found[i].removed for i in found if i)
    assert all(i <= r.start and r.end <= i + 55 for i, row in found.items() for r in row.ranges)


def test_paragraphs_with_a_common_phrase_meet_only_if_they_may_be_similar():
    draw = np.random.default_rng(4)
    phrase = draw.integers(1, 2**62, 12)
    sets = [np.append(phrase, draw.integers(1, 2**62, 4)) for _ in range(500)]
    sets += [np.append(s[:-1], draw.integers(1, 2**62, 1)) for s in sets]
    flat, opening, count = np.concatenate(sets), np.arange(1000) * 16, passages.bands(0.8)
    held = np.bincount(flat % passages.COUNTERS, minlength=passages.COUNTERS)
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.ListArray.from_arrays(np.append(opening, len(flat)).astype(np.int32), flat)],
                                       names=["code", "shingles"])
    on_key = {}
    for part in passages._spread(count, held, 0.8)([batch]):
        for key, code in zip(part["key"].to_pylist(), part["code"].to_pylist()):
            on_key.setdefault(key, set()).add(code)
    assert max(map(len, on_key.values())) == 2
    met = np.any([key[:500] == key[500:] for key in passages._keys(flat.view(np.uint64), opening, count)], axis=0)
    assert met.sum() > 490 and all({i, i + 500} in on_key.values() for i in np.flatnonzero(met))


def test_long_texts_encode_as_in_one_piece(told):
    ranks = bpe.rank_file()
    text = " ".join(t for _, t in told) + "  two  blanks\n\n it's 12 " + "é" * 500
    whole = bpe.encoder(ranks).encode_ordinary(text)
    assert isinstance(bpe.encoder(ranks), tiktoken.Encoding)
    assert all(bpe.encode(text, ranks, part).tolist() == whole for part in (1, 7, 1000, 1 << 20))


def test_languages_of_texts_kept_from_learning(spark, odd_docs):
    model = language_id.train(odd_docs.where("doc_id < 40"))
    found = language_id.detect(odd_docs, model, keep=["doc_id", "lang", "text"]).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id is not None and 40 <= r.doc_id < 60)
    assert {r.lang_pred for r in found if not re.search("[a-zß-ÿ]", r.text or "")} == {"und"}


def test_copies_of_a_text_are_learned_once(spark, told, monkeypatch):
    monkeypatch.setattr(language_id, "fit", lambda rarity, rows: rows)
    docs = spark.createDataFrame([(text, lang) for lang, text in told + told[:2] * 500], "text string, lang string")
    assert language_id.train(docs) == sorted((text, lang) for lang, text in told)
    assert 5 <= len(language_id.train(docs, per_language=10)) <= 40


def test_toxic_texts_kept_from_learning(told):
    draw = random.Random(3)
    rows = [(" ".join([*t.split()[:30], *(["idiot", "moron"] if i % 2 else []), *draw.sample(t.split(), 30)]), i % 2) for i, (_, t) in enumerate(told * 5)]
    model = toxicity.fit(rows[:240])
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in rows[240:]]) > 0.9
    assert all(0 <= model.score(t) < 0.5 for t in (None, "", " "))


def test_text_probabilities(spark, odd_docs):
    docs = odd_docs.withColumn("learned", F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True)))
    rows = docs.select("doc_id", "text", "learned").collect()
    counts: dict = {}
    for r in rows:
        for w in [*SPACED.findall(lower(r.text)), None] if r.learned else ():
            counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    base = lambda t: sum(np.log10((counts.get(w, 0) + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in [*SPACED.findall(lower(t)), None])
    found = neural_lm.score(docs, "learned").collect()
    assert np.allclose(sorted(r.base_score for r in found), sorted(base(r.text) for r in rows))
    assert {r.train_tokens for r in found} == {n} and all(r.score < 0 for r in found)


def test_symbol_chances_add_up_to_one():
    known = neural_lm.Vocabulary(np.array([3, 9], np.uint64), np.arange(2 + neural_lm.OPENINGS + 1), np.ones(neural_lm.OPENINGS + 1, int), np.array([0, 1]))
    near, far, total = neural_lm._tables(neural_lm._flat(neural_lm._start(known)).tobytes(), len(known.counts))
    assert np.allclose(np.exp(near[5] + far[7] - total[5, 7]).sum(), 1, atol=1e-4)


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + draw.normal(scale=0.05, size=16)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 1), (202, [0.0] * 16, 1), (203, [None] * 16, 1), (204, [float("nan")] * 16, 1), (205, rows[0][1], None), (206, [], 0)]
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, x in rows if i < 201}
    part = {i: x for i, _, x in rows}
    want = {i: sum(j != i and part[i] == part[j] and unit[i] @ unit[j] >= 0.93 for j in unit) if i in unit else 0 for i in part}
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and {r.component_id for r in found if r.vec_id == 200} == {0}


def test_trees_and_blocks_count_each_link_once(spark):
    draw = np.random.default_rng(6)
    crowd = draw.normal(size=16) + draw.normal(scale=0.02, size=(300, 16))
    pairs = np.repeat(draw.normal(size=(300, 16)), 2, axis=0) + draw.normal(scale=0.05, size=(600, 16))
    rows = np.concatenate([crowd, pairs])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_vectors(table, leaf=40).collect()}
    counts = np.array([found[i].n_links for i in range(900)])
    assert (counts <= want).all() and counts.sum() >= 0.99 * want.sum() and counts[300:].sum() >= 0.9 * want[300:].sum()
    assert {found[i].component_id for i in range(300)} == {0}


def test_licences_by_canonical_wording(spark):
    rows = [(1, "Copyright 2020 A. Body\nreleased under the M.I.T. licence"), (2, "Words.\nRELEASED  under the MIT Licence!"),
            (3, "(c) Somebody\nLicensed under the MIT license"), (4, None), (5, "")]
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.licensed(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()}
    assert found == {2: (["MIT"], False), 3: (["MIT"], True)}


def test_full_licences_are_found_however_they_are_wrapped(spark):
    texts = {file.name.removesuffix(".txt"): file.read_text() for file in files("ticklake.llm").joinpath("licence_texts").iterdir()}
    wrap = lambda text, width: "\n\n".join(textwrap.fill(p, width, break_on_hyphens=False) if "(C)" not in p and "(c) " not in p[:30] else p for p in text.split("\n\n"))
    rows = [(f"{name} {width}", f"Some tool.\n\n{wrap(text, width) if width else text}\n\nMore words.") for name, text in texts.items() for width in (0, 50, 72, 100, 9999)]
    rows += [("alone", "MIT License\n\nCopyright (c) 2020 A. Body\nAll rights reserved.\n\n" + texts["MIT"].split("\n\n", 1)[1]),
             ("cut", texts["ISC"].split("\n\n")[1].replace("granted, ", "granted,\n")), ("changed", texts["MIT"].replace("free of charge", "for a fee"))]
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.licensed(
        spark.createDataFrame(rows, "doc_id string, text string"), licences.known_licences(spark)).collect()}
    assert found == {name: ([name.split(" ")[0]], False) for name, _ in rows[:-3]} | {"alone": (["MIT"], True), "cut": (["ISC"], True)}


def test_totals_follow_changes_and_ignore_repeated_commits(spark, tmp_path):
    store, schema = str(tmp_path / "store"), "source string, lang string, tokenizer string, was long, now long"
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, None, "v1", None, 7)], schema)
    second = spark.createDataFrame([("a", "en", "v1", 10, 12), ("a", "en", "v1", 5, None), (None, None, "v1", 7, None)], schema)
    for changes, batch in ((first, "1"), (second, "2"), (second, "2")):
        token_counts.commit(changes, store, batch)
    assert [tuple(r) for r in token_counts.totals(spark, store).collect()] == [("a", "en", "v1", 1, 12)]


def test_token_totals_ignore_attempts_cut_short(spark, tmp_path):
    store, schema = str(tmp_path / "totals"), "source string, lang string, tokenizer string, was long, now long"
    assert token_counts.totals(spark, store).collect() == []
    changes = spark.createDataFrame([("a", "en", "v1", None, 10), ("b", "en", "v1", None, 5)], schema)
    token_counts.commit(changes, store, "1")
    half = spark.createDataFrame([("a", "en", "v1", 1, 10)], "source string, lang string, tokenizer string, n_docs long, n_tokens long")
    half.write.parquet(f"{store}/batch=1/attempt=0")  # made up: written in part, never marked
    half.write.parquet(f"{store}/batch=2/attempt=0")
    assert {tuple(r) for r in token_counts.totals(spark, store).collect()} == {("a", "en", "v1", 1, 10), ("b", "en", "v1", 1, 5)}


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_docs, told, tmp_path, empty):
    spark.createDataFrame([(1, " ".join(told[5][1].split()[:20]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = odd_docs.limit(0) if empty else odd_docs
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, written(stage(spark, docs, str(tmp_path)), "stage")
    found = docs.collect()
    assert len({r.doc_id for r in found if r.doc_id is not None}) == len([r for r in found if r.doc_id is not None])
    assert not found if empty else {1, 2, 3, 4}.issubset({r.doc_id for r in found}) and 100 not in {r.doc_id for r in found}
    assert docs.columns == ["doc_id", "token_ids", "n_tokens", "intact"] and columns == odd_docs.columns
    assert all(r.intact for r in found)


@pytest.mark.parametrize("taught", [["en"], ["en", "de"]])
def test_texts_in_a_language_that_no_label_teaches_go(spark, told, taught):
    draw = random.Random(9)
    other = " ".join(draw.choice(["mikäli", "yksityinen", "kuuluu", "jokainen", "hyvä", "työpaikka"]) + draw.choice(["ssä", "lle", "ksi"]) for _ in range(60))
    known = [text for lang, text in told if lang in taught]
    mixed = " ".join(next(text for lang, text in told if lang == x) for x in taught)
    rows = [(i, text, lang) for i, (lang, text) in enumerate(told) if lang in taught] + [(100, other, None), (101, mixed, None)]
    kept = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.text for r in kept.collect()) == sorted([*known, mixed])


def test_ids_decode_to_the_same_bytes(spark, odd_docs):
    ranks = bpe.rank_file()
    found = bpe.decode_ids(bpe.encode_texts(odd_docs, ranks, keep=["text"]), ranks).collect()
    assert all(hashlib.sha256(r.decoded).digest() == hashlib.sha256((r.text or "").encode()).digest() for r in found)
