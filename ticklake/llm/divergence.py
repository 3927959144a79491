"""How far the sources of a language differ in the words they use.

Texts are indexed in one pass: each task gathers the postings of its documents
in memory, (word, language, source) with occurrences and documents, and when
``POSTINGS`` of them are held it gives them out as a run sorted by word. Runs are
shuffled by word; Spark's sort merges those of a shard, and their sums are the
frequencies. Sources are then compared without setting every word of one
against every word of the other: a word that a source lacks has the same share
there as any other it lacks, so only words that both hold need a correction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.arrow_text import added_up, blocks, cut_out, mixed, word_codes, words
from ticklake.llm.components import written

#: Bytes of words made of ASCII letters and of everything beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
#: Postings that a task holds before it gives out a run.
POSTINGS = 1 << 20
#: Sums for pairs of sources that a task holds before it gives them out.
PAIRS = 1 << 20
#: Shares are whole parts of this.
WHOLE = 1_000_000_000


def _keys(codes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Keys of words within places (rows or groups). Codes are mixed once more, since a place's number can be a short word's value too."""
    return mixed(codes) + mixed(place.astype(np.uint64) + np.uint64(1))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ``lang, source, term, n, docs`` sorted by term, each from as many texts as fit into memory."""
    names, held, size = {}, [], 0

    def run(part: tuple) -> pa.RecordBatch:
        _, n, docs, terms, group = part
        known = pa.array(list(names), pa.struct([("lang", pa.string()), ("source", pa.string())]))
        lang, source = known.take(group).flatten()
        out = pa.RecordBatch.from_arrays([lang, source, terms, pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])
        return out.take(pc.sort_indices(terms))

    for batch in batches:
        pairs = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        groups = np.array([names.setdefault(p, len(names)) for p in pairs], np.int64)
        for block in blocks(batch["text"]):
            found = words(block, LETTERS)
            if not len(found.start):
                continue
            codes = word_codes(block, found)
            _, one, times = np.unique(_keys(codes, found.row), return_index=True, return_counts=True)
            group = groups[block.first + found.row[one]]
            terms = cut_out(block.data, found.start[one], found.end[one])
            held.append(added_up([(_keys(codes[one], group), times, np.ones(len(one), np.int64), terms, pa.array(group))], 2))
            size += len(held[-1][0])
            if size >= POSTINGS:
                held = [added_up(held, 2)]
                size = len(held[0][0])
                if size >= POSTINGS // 2:
                    yield run(held[0])
                    held, size = [], 0
    if held:
        yield run(added_up(held, 2))


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang, source, term, n``: occurrences of words that at least ``least_docs`` documents of their language hold.

    Also ``lang_n``, those in the whole language, and ``first``, true for one row of each word of a language.
    """
    runs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]).mapInArrow(
        _runs, "lang string, source string, term string, n long, docs long")
    term = Window.partitionBy("lang", "term")
    counts = runs.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return counts.select("lang", "source", "term", "n", F.sum("docs").over(term).alias("docs"), F.sum("n").over(term).alias("lang_n"),
                         (F.row_number().over(term.orderBy("source")) == 1).alias("first")).where(F.col("docs") >= least_docs).drop("docs")


def share(n: Column, total: Column, kept: Column) -> Column:
    """A word's smoothed share of its group's words, from 1, in whole parts of ``WHOLE``; exact for counts of any size."""
    wide = lambda x: x.cast("decimal(20,0)")
    return F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (wide(n) + 5), wide(total) + 5 * wide(kept)) + 1


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections of pairs of sources for the words that both hold: ``lang, a, b, more``, several rows for a pair.

    Takes ``lang, term, place, p, base`` in the order of their first three columns.
    """
    langs, held, sums, size = {}, None, [], 0

    def added(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.lexsort(rows[:3])]
        first = np.flatnonzero(np.r_[True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)])
        return np.vstack([rows[:3, first], np.add.reduceat(rows[3], first)])

    def out(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(langs), pa.string()).take(pa.array(rows[2])), *map(pa.array, (rows[1], rows[0], rows[3]))],
                                          names=["lang", "a", "b", "more"])

    def compared(rows: pa.Table, starts: np.ndarray) -> Iterator[np.ndarray]:
        word = np.searchsorted(starts, np.arange(len(rows)), side="right")
        lang = rows["lang"].combine_chunks().dictionary_encode()
        own = np.array([langs.setdefault(x, len(langs)) for x in lang.dictionary.to_pylist()])[lang.indices.to_numpy()]
        place, p, base = (rows[c].to_numpy() for c in ("place", "p", "base"))
        apart, low = 1, np.arange(len(rows))
        while len(low := low[low + apart < len(rows)]) and len(low := low[word[low] == word[low + apart]]):
            high = low + apart
            yield np.stack([place[high], place[low], own[low], np.minimum(p[low], p[high]) - np.minimum(p[low], base[high])])
            apart += 1

    def taken(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonlocal sums, size
        for part in compared(rows, starts):
            sums.append(part)
            size += part.shape[1]
            if size >= PAIRS:
                sums = [added(sums)]
                size = sums[0].shape[1]
                if size >= PAIRS // 2:
                    yield out(sums[0])
                    sums, size = [], 0

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if len(rows) < 2:
            held = rows
            continue
        changes = [pc.not_equal(rows[c][1:], rows[c][:-1]).to_numpy() for c in ("lang", "term")]
        starts = np.flatnonzero(np.r_[True, changes[0] | changes[1]])
        yield from taken(rows[:starts[-1]], starts[:-1])
        held = rows[starts[-1]:]  # the next batch may go on with this word
    if held is not None:
        yield from taken(held, np.array([0]))
    if sums:
        yield out(added(sums))


def divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How each source of a language differs from the others: ``lang, source, part, item, value, rank``.

    Only words in at least ``least_docs`` documents of a language count there. With part ``pair`` the item is another
    source and the value the summed difference of all words' shares (``share``); with part ``term`` it is one of the
    ``top`` words whose share here lies furthest above the language's. Ranks go by value, then by item. Null texts,
    languages and sources count as empty; a source without words is compared like any other, an only source
    has no pairs, and an empty table gives no rows. Repeated rows count each time.
    """
    counts = written(term_counts(docs, least_docs), "term-counts")
    every = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    whole = counts.where("first").groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("kept"))
    groups = every.join(sizes, ["lang", "source"], "left").join(whole, "lang", "left").na.fill(0)
    base = F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0)
    groups = written(groups.withColumn("base", base).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("base", "source")).cast("long")), "sources")
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", "base", share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("q"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    pairs = _differences(shares, groups).withColumn("rank", F.row_number().over(best))
    return pairs.unionByName(terms)


def _differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, part, item, value`` for every two sources of a language.

    Two numbers differ by their sum less twice the smaller one. So a pair needs the two sums of shares and the sum of the
    smaller shares. Let ``a`` be the source in which a missing word's share (``base``) is smaller: the words
    that ``a`` lacks give that share. Those it has are first set against the other's ``base``, by running sums over the shares of ``a``,
    and then corrected where the other source has the word too.
    """
    own = groups.select("lang", F.col("place").alias("a"), F.col("source").alias("a_source"), F.col("base").alias("a_base"), "kept", "held")
    other = groups.select("lang", F.col("place").alias("b"), F.col("source").alias("b_source"), F.col("base").alias("b_base"))
    pairs = own.join(other, "lang").where("a < b")
    sums = shares.groupBy("lang", "place").agg(F.sum(F.col("p") - F.col("base")).alias("above"))
    points = shares.groupBy("lang", F.col("place").alias("a"), F.col("p").alias("x")).agg(F.count("*").alias("words"))
    upto = Window.partitionBy("lang", "a").orderBy("x").rangeBetween(Window.unboundedPreceding, 0)
    met = points.unionByName(pairs.select("lang", "a", F.col("b_base").alias("x"), "b", "held"), allowMissingColumns=True).withColumns(
        {"below": F.coalesce(F.sum("words").over(upto), F.lit(0)), "smaller": F.coalesce(F.sum(F.col("words") * F.col("x")).over(upto), F.lit(0))})
    met = met.where("b is not null").select("lang", "a", "b", (F.col("smaller") + F.col("x") * (F.col("held") - F.col("below"))).alias("least"))
    ordered = shares.select("lang", "term", "place", "p", "base").repartition("lang", "term").sortWithinPartitions("lang", "term", "place")
    common = ordered.mapInArrow(_common, "lang string, a long, b long, more long").groupBy("lang", "a", "b").agg(F.sum("more").alias("more"))
    above = lambda side: sums.select("lang", F.col("place").alias(side), F.col("above").alias(f"{side}_above"))
    found = pairs.join(met, ["lang", "a", "b"]).join(common, ["lang", "a", "b"], "left").join(above("a"), ["lang", "a"], "left").join(
        above("b"), ["lang", "b"], "left").na.fill(0, ["more", "a_above", "b_above"])
    whole = F.col("kept") * (F.col("a_base") + F.col("b_base")) + F.col("a_above") + F.col("b_above")
    smaller = (F.col("kept") - F.col("held")) * F.col("a_base") + F.col("least") + F.col("more")
    found = found.withColumn("value", whole - 2 * smaller)
    sides = F.explode(F.array(*[F.struct(F.col(f"{x}_source").alias("source"), F.col(f"{y}_source").alias("item")) for x, y in ("ab", "ba")]))
    return found.select("lang", "value", sides.alias("s")).select("lang", "s.source", F.lit("pair").alias("part"), "s.item", "value")
