"""Phrases whose words stand together more often than chance, for each language.

A phrase with ``least`` occurrences in all texts has its proportional share of
them in at least one shard of the texts. So every task first mines its own
shards completely at a count lowered below that share, from short phrases to long ones.
What is frequent in the shards is then counted exactly over all texts. Longer
phrases are mined after pairs of words: each pair inside a frequent phrase is frequent.

The phrases to count are handed to the tasks as a filter of fixed size, which may let others pass but
loses none. From about ``least / 2`` shards on, a shard reports single occurrences. The
shuffle then holds all pairs of words, and those that are frequent keep the longer phrases few.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.arrow_text import added_up, blocks, cut_out, give_back, mixed, shingle_codes, slices, word_codes, words
from ticklake.llm.components import written

WORDS = np.ones(256, dtype=bool)
WORDS[[9, 32]] = False
#: Bytes that end a piece; no phrase reaches over them: . , ; : ! ? and line feed to carriage return.
ENDS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
WORDS[ENDS] = False
LONGEST = 5
#: Words that a shard holds at least if its task has so many (it holds less than twice as many), and phrases that a task holds before it gives them out.
SHARD = 3_000_000
PHRASES = 1 << 20
#: Phrases whose keys are worked out at once.
STEP = 1 << 19
#: Bytes of text whose phrases are counted at once.
COUNTED = 1 << 21
#: The filter of phrases has this many bits (as a power of two), packed in blocks.
FILTER, BLOCK = 26, 20


class Text:
    """Words of one or more blocks of text: code, piece and language of each, the latter by its place in ``langs``."""

    def __init__(self, codes: np.ndarray, piece: np.ndarray, lang: np.ndarray, langs: dict):
        self.codes, self.piece, self.lang = codes, piece, lang
        self.salt = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in langs], np.uint64)

    def phrases(self, n: int, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``n`` words begin (only places in ``at``, if given), and their keys, which differ by language."""
        if len(self.codes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        whole = self.piece[n - 1:] == self.piece[:len(self.piece) - n + 1]
        at = np.flatnonzero(whole) if at is None else at[at < len(whole)][whole[at[at < len(whole)]]]
        keys, salt = np.empty(len(at), np.uint64), mixed(self.salt + np.uint64(n))
        for i in range(0, len(at), STEP):
            own = at[i:i + STEP]
            codes = shingle_codes(self.codes[own[0]:own[-1] + n], n)
            keys[i:i + STEP] = mixed(codes[own - own[0]] + salt[self.lang[own]])
        return at, keys


def _inner(text: Text, passed: np.ndarray | None) -> np.ndarray | None:
    """Places where two words stand that pass the filter, and the pair after them too."""
    if passed is None:
        return None
    at, keys = text.phrases(2)
    at = at[_passes(passed, keys)]
    return at[np.isin(at + 1, at, assume_unique=True)]


def _among(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``found``."""
    out = np.zeros(len(keys), bool)
    for i in range(0, len(keys) if len(found) else 0, STEP):
        own = keys[i:i + STEP]
        out[i:i + STEP] = found[np.minimum(np.searchsorted(found, own), len(found) - 1)] == own
    return out


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _packed(keys: DataFrame) -> np.ndarray:
    """The filter that all ``key``s pass; at most ``2**FILTER`` bits come to the driver."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = {}
        for batch in batches:
            at = batch["at"].to_numpy()
            for block in np.unique(at >> BLOCK):
                marks.setdefault(int(block), np.zeros(1 << BLOCK, bool))[at[at >> BLOCK == block] & (1 << BLOCK) - 1] = True
        for block, own in marks.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "bits": [np.packbits(own, bitorder="little").tobytes()]})

    at = keys.select(F.shiftrightunsigned("key", 64 - FILTER).alias("at"))
    packed = at.repartition(F.shiftright("at", BLOCK)).mapInArrow(pack, "block long, bits binary").collect()
    bits = np.zeros(1 << FILTER - 3, np.uint8)
    for row in packed:
        start = row["block"] << BLOCK - 3
        bits[start:start + (1 << BLOCK - 3)] |= np.frombuffer(row["bits"], np.uint8)
    return bits


def _parts(batch: pa.RecordBatch, names: dict) -> Iterator[tuple]:
    """A batch's texts block by block: bytes, words, their ``Text``, and the bytes of each language (numbered by ``names``)."""
    lang = np.array([names.setdefault(x, len(names)) for x in batch["lang"].to_pylist()], np.int64)
    for block in blocks(batch["text"], COUNTED):
        found = words(block, WORDS)
        own = lang[block.first:block.first + block.rows]
        size = np.bincount(own, np.diff(block.offsets), len(names)).astype(np.int64)
        piece = np.cumsum(ENDS[block.data])[found.start] + found.row
        yield block.data, found, Text(word_codes(block, found), piece.astype(np.int32), own[found.row].astype(np.int32), names), size


def _likely(docs: DataFrame, least: int, lengths: range, pairs: np.ndarray | None = None) -> np.ndarray:
    """A filter for all phrases of these lengths that may have ``least`` occurrences.

    Each shard reports what occurs there at least half as often as its share of the language's bytes asks for. Whatever a
    shard keeps to itself lies below that, in all shards together below ``least / 2``. So a phrase is out if
    its reported counts do not exceed those bounds by the other half.
    """
    bytes_in = dict(docs.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect())

    def mined(parts: list[tuple[Text, np.ndarray]], names: dict) -> pa.RecordBatch:
        texts = [text for text, _ in parts]
        ends = np.cumsum([0, *[t.piece[-1] + 1 if len(t.piece) else 0 for t in texts]])
        text = Text(np.concatenate([t.codes for t in texts]), np.concatenate([t.piece + e for t, e in zip(texts, ends)]),
                    np.concatenate([t.lang for t in texts]), names)
        size = np.sum([np.pad(s, (0, len(names) - len(s))) for _, s in parts], axis=0)
        parts.clear()
        support = np.array([-(-least * int(s) // (2 * max(bytes_in[x], 1))) for x, s in zip(names, size)])
        at, out = _inner(text, pairs), []
        for n in lengths:
            at, keys = text.phrases(n, at)
            often = np.zeros(len(at), bool)
            for lang, bound in enumerate(support):  # one language after the other, to hold less at once
                own = keys[text.lang[at] == lang]
                found, times = np.unique(own, return_counts=True)
                found, times = found[times >= bound], times[times >= bound]
                out.append((found.view(np.int64), times - bound + 1))
                often[text.lang[at] == lang] = _among(own, found)
            at = at[often]
            if n > 1:  # the next length needs this one at both ends
                at = at[np.isin(at + 1, at, assume_unique=True)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["key", "above"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held, size = {}, [], 0
        for part in (part for batch in batches for part in slices(batch)):
            for _, _, text, own in _parts(part, names):
                held.append((text, own))
                size += len(text.codes)
                if size >= 2 * SHARD:  # cut in two, so that no small rest is left at the end: its share would be a single occurrence
                    half = int(np.searchsorted(np.cumsum([len(t.codes) for t, _ in held]), SHARD)) + 1
                    first, held = held[:half], held[half:]
                    size = sum(len(t.codes) for t, _ in held)
                    yield mined(first, names)
        if held:
            yield mined(held, names)
        give_back()

    reported = docs.mapInArrow(run, "key long, above long").groupBy("key").agg(F.sum("above").alias("above"))
    return _packed(reported.where(2 * F.col("above") >= least))


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n``: all phrases of up to ``LONGEST`` words with at least ``least`` occurrences.

    An empty phrase stands for the number of all words of the language. ``docs`` has ``lang`` and ``text`` without nulls.
    """
    pairs = _likely(docs, least, range(1, 3))
    long = _likely(docs, least, range(3, LONGEST + 1), pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = {}, []

        def out(part: tuple) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(names), pa.string()).take(part[3]), part[2], pa.array(part[1])], names=["lang", "phrase", "n"])

        for part in (part for batch in batches for part in slices(batch)):
            for data, found, text, _ in _parts(part, names):
                if not len(found.start):
                    continue
                size = found.end - found.start + 1  # each word and a space
                start = np.cumsum(size) - size
                plain = data[np.minimum(np.arange(size.sum()) + np.repeat(found.start - start, size), len(data) - 1)]
                plain[start + size - 1] = 32
                both = _inner(text, pairs)
                for n in range(1, LONGEST + 1):
                    at, keys = text.phrases(n, None if n < 3 else both)
                    passed = _passes(pairs if n < 3 else long, keys)
                    key, one, times = np.unique(keys[passed], return_index=True, return_counts=True)
                    one = at[passed][one]
                    held.append((key, times, cut_out(plain, start[one], (start + size)[one + n - 1] - 1), pa.array(text.lang[one])))
                own, times = np.unique(text.lang, return_counts=True)
                held.append((own.astype(np.uint64), times, pa.array([""] * len(own), pa.string()), pa.array(own)))
            if sum(len(p[0]) for p in held) >= PHRASES:
                held = [added_up(held, 1)]
                if len(held[0][0]) >= PHRASES // 2:
                    yield out(held[0])
                    held = []
        if held:
            yield out(added_up(held, 1))
        give_back()

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases have 2 to ``LONGEST`` words within a piece of text and at least ``least`` (``a``) occurrences. ``score`` compares ``a`` with what chance
    would give at the phrase's weakest cut, in thousandths: ``1000 * a * n / (l * r)``, where ``l`` and ``r`` count the two
    parts and ``n`` all words of the language. Phrases that occur only inside a longer one are left out. Null texts are empty,
    and a null language is ``und``. Repeated rows count each time. Without frequent phrases there are no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = written(frequent_phrases(docs, least), "phrases")
    several = found.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    size = F.size("words")
    joined = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, size - F.col("k")).alias("rest"))
    side = lambda part, name: found.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    total = found.where("phrase = ''").select("lang", "n")
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.call_function("div", wide("a") * wide("n") * F.lit(1000).cast("decimal(4,0)"), wide("l") * wide("r"))
    cuts = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"]).join(total, "lang")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    places = F.explode(F.sequence(F.lit(1), size - F.col("m") + 1))
    inside = several.where(size > 2).withColumn("m", F.explode(F.sequence(F.lit(2), size - 1))).withColumn("place", places).select(
        "lang", joined(F.col("place"), F.col("m")).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = weakest.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
