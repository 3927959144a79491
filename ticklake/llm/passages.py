"""Passages that documents share, found by MinHash bands over short paragraphs.

A passage can stand anywhere in a text, so paragraphs end where the words say
so: at a word whose code is the smallest among its ``REACH`` neighbours on either
side. The same passage is then cut in the same places whatever surrounds it, and
any run of some fifty words holds whole paragraphs (13 words on average).

Copies of a paragraph have one content code. Near copies meet in a MinHash band.
Most that meet are ruled out by the parities of their shingles. For the others the
texts are read again, a Bloom filter of fixed size picks their shingles, and those
that share a key and one of their rarest shingles are linked by exact Jaccard
similarity, with one link at most for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.arrow_text import SPACED, blocks, mixed, shingle_codes, word_codes, words
from ticklake.llm.components import components, written

REACH = 6
SHINGLE = 5
#: A repeated run of fewer words, such as a licence line, is left alone.
LEAST_WORDS = 14
FILTER_BITS = 1 << 26
#: Paragraphs on one key whose parities are compared with each other; a shingle in no more of them is rare.
FEW = 32
#: Counters of how common shingles are.
COUNTERS = 1 << 20
_COUNT = np.uint64(56)


def bands(similarity: float, recall: float = 0.99, rows: int = 2) -> int:
    """The fewest bands of ``rows`` MinHash values that find a pair of this similarity with chance ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def paragraphs(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block: row, first word, words and content code of its paragraphs, its shingles and each one's paragraph.

    Only paragraphs of ``SHINGLE`` words or more count.
    """
    for block in blocks(column):
        found = words(block, SPACED)
        n = len(found.row)
        if n < SHINGLE:
            continue
        code, row = word_codes(block, found), found.row
        pair = np.append(shingle_codes(code, 2), np.uint64(0))
        pair[:-1][row[1:] != row[:-1]] = ~np.uint64(0)  # the last word of a text has no follower
        pair[-1] = ~np.uint64(0)
        opens = np.ones(n, bool)
        for k in range(1, min(REACH + 1, n)):
            other = row[k:] != row[:-k]
            opens[k:] &= (pair[k:] < pair[:-k]) | other
            opens[:-k] &= (pair[:-k] <= pair[k:]) | other
        first = np.searchsorted(row, row)
        opens |= first == np.arange(n)
        start = np.flatnonzero(opens)
        size = np.diff(np.append(start, n))
        of = np.cumsum(opens) - 1
        at = np.flatnonzero(of[:n - SHINGLE + 1] == of[SHINGLE - 1:])
        shingles = shingle_codes(code, SHINGLE)[at]
        long = size >= SHINGLE
        place = np.cumsum(long) - 1
        start, size = start[long], size[long]
        if len(start):
            opening = np.searchsorted(of[at], np.flatnonzero(long))
            total = np.add.reduceat(mixed(shingles ^ (at - start[place[of[at]]]).astype(np.uint64)), opening)
            yield row[start] + block.first, start - first[start], size, mixed(total), shingles, place[of[at]]


def _signed(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(c.astype(np.int64)) for c in columns]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, start, size, code, _, _ in paragraphs(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
                 *_signed(code)], names=["id", "start", "size", "code"])


def _keys(shingles: np.ndarray, opening: np.ndarray, count: int, rows: int = 2) -> Iterator[np.ndarray]:
    """The key of every paragraph in each of ``count`` bands: ``rows`` MinHash values together."""
    for band in range(count):
        key = np.full(len(opening), band, np.uint64)
        for k in range(rows):
            seed = mixed(np.array([band * rows + k + 1], np.uint64))
            key = mixed(key ^ np.minimum.reduceat((shingles ^ seed) * np.uint64(0x9E3779B97F4A7C15), opening))
        yield key


def _banded(count: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, code, shingles, of in paragraphs(batch.column(0)):
                opening = np.searchsorted(of, np.arange(len(code)))
                parity = np.bitwise_xor.reduceat(np.uint64(1) << (shingles % _COUNT), opening)
                parity |= np.minimum(np.diff(np.append(opening, len(of))), 255).astype(np.uint64) << _COUNT
                for key in _keys(shingles, opening, count):
                    yield pa.RecordBatch.from_arrays(_signed(key, code, parity), names=["key", "code", "parity"])

    return run


def _possible(similarity: float) -> Callable:
    """Paragraphs whose parities differ from another one's on the same key in no more bits than the similarity allows.

    Each is compared with the next ``FEW``; any two further apart on a key both count as possible.
    """
    share = (1 - similarity) / (1 + similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            rows = rows[:, np.append(True, (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0))[:rows.shape[1]]]
            key, code, parity = rows[0], rows[1], rows[2].view(np.uint64)
            found, i = np.zeros(len(key), bool), np.arange(len(key))
            for k in range(1, FEW + 2):
                i = i[i + k < len(key)]
                i = i[key[i] == key[i + k]]
                a, b = parity[i], parity[i + k]
                near = i[(np.bitwise_count((a ^ b) << np.uint64(8)) <= share * ((a >> _COUNT) + (b >> _COUNT)) + 1e-9) | (k > FEW)]
                found[near] = found[near + k] = True
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(code[found]))], names=["code"])
            held = rows[:, -FEW - 1:]

    return run


def _common(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle, in a table of fixed size that several shingles may share; few holders count as none."""
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.pmod("shingle", F.lit(COUNTERS)).alias("at")).count()
    table = np.zeros(COUNTERS, np.int64)
    for at, held in counts.where(F.col("count") > FEW).toLocalIterator():
        table[at] = held
    return table


def _rarest(shingles: np.ndarray, of: np.ndarray, held: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of every set, and the set of each: any two sets of this similarity have one of them in common.

    Similar sets differ in few shingles. In an order that all sets share, one set's first shingles, one more than may
    be missing from the other, therefore meet those of the other.
    """
    order = np.lexsort((shingles, held[(shingles.view(np.int64) % len(held))], of))
    shingles, of = shingles[order], of[order]
    new = np.append(True, (np.diff(of) != 0) | (shingles[1:] != shingles[:-1]))[:len(of)]
    shingles, of = shingles[new], of[new]
    size = np.bincount(of)
    place = np.arange(len(of)) - (np.cumsum(size) - size)[of]
    first = place <= size[of] - np.ceil(similarity * size[of] - 1e-9)
    return shingles[first], of[first]


def _spread(count: int, held: np.ndarray, similarity: float) -> Callable:
    """The sets of shingles with a key for each band and each of their rarest shingles.

    A common phrase gives many different paragraphs one MinHash value; their rarest shingles keep them apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column(1)
            opening = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
            if len(opening):
                shingles = sets.flatten().to_numpy().view(np.uint64)
                of = np.repeat(np.arange(len(opening)), np.diff(np.append(opening, len(shingles))))
                rare, own = _rarest(shingles, of, held, similarity)
                rows = batch.take(pa.array(own))
                for key in _keys(shingles, opening, count):
                    yield pa.RecordBatch.from_arrays([*_signed(mixed(key[own] ^ rare)), *rows.columns], names=["key", "code", "shingles"])

    return run


def joined(codes: list[int], sets: list[set[int]], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all sets as those of this Jaccard similarity do, at most one for each set.

    A set that is linked is compared only with those that no other has reached.
    """
    apart, reached = list(range(len(codes))), []
    while apart:
        own = reached.pop() if reached else apart.pop()
        left = []
        for i in apart:
            both = len(sets[own] & sets[i])
            if both >= similarity * (len(sets[own]) + len(sets[i]) - both):
                yield codes[own], codes[i]
                reached.append(i)
            else:
                left.append(i)
        apart = left


def _linked(similarity: float) -> Callable:
    """Links between the sets of one key; rows come sorted by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, codes, sets = None, [], []
        for batch in chain(batches, [None]):
            links = []
            for key, code, own in zip(*(c.to_pylist() for c in batch.columns)) if batch else [(None, None, ())]:
                if key != last:
                    links += joined(codes, [set(s) for s in sets], similarity) if len(codes) > 1 else ()
                    last, codes, sets = key, [], []
                codes.append(code)
                sets.append(own)
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _filter(codes: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``code``: one bit each among ``FILTER_BITS``."""
    bit = F.pmod("code", F.lit(FILTER_BITS))
    parts = codes.groupBy((F.shiftright(bit, 6)).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(code, 64) as int))")).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for at, bits in parts.toLocalIterator():
        table[at] = bits
    return table.view(np.uint64)


def _wanted(known: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, code, shingles, of in paragraphs(batch.column(0)):
                bit = code % np.uint64(FILTER_BITS)
                hit = (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit % np.uint64(64))) & np.uint64(1) > 0
                if hit.any():
                    size = np.bincount(of, minlength=len(code))[hit]
                    own = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), *_signed(shingles[hit[of]]))
                    yield pa.RecordBatch.from_arrays([*_signed(code[hit]), own], names=["code", "shingles"])

    return run


def near_paragraphs(texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links (``a``, ``b``) between content codes that join all paragraphs of at least this Jaccard similarity of shingles."""
    count = bands(similarity)
    codes = written(
        texts.mapInArrow(_banded(count), "key long, code long, parity long").repartition("key")
        .sortWithinPartitions("key", "code").mapInArrow(_possible(similarity), "code long").distinct(), "near-paragraphs")
    known = texts.mapInArrow(_wanted(_filter(codes)), "code long, shingles array<long>")
    sets = written(known.join(codes, "code").groupBy("code").agg(F.first("shingles").alias("shingles")), "near-shingles")
    return sets.mapInArrow(_spread(count, _common(sets), similarity), "key long, code long, shingles array<long>").repartition("key").sortWithinPartitions(
        "key").mapInArrow(_linked(similarity), "a long, b long")


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """A row for each document that shares a passage with another one.

    Columns: ``id``; ``first_id``, the smallest id among the documents that hold
    one of its passages; ``ranges``, the word ranges (from 0, end excluded) of all
    its shared passages of ``LEAST_WORDS`` words or more; and ``removed``, those of
    them that a document with a smaller id holds too. Words are runs without
    white space, A-Z lower-cased. Rows with one id count as one document; rows
    without an id, null, empty and short texts share nothing. An empty table gives no rows.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    fields = [T.StructField("start", T.IntegerType()), T.StructField("size", T.IntegerType()), T.StructField("code", T.LongType())]
    places = written(texts.mapInArrow(_places, T.StructType([texts.schema["id"], *fields])), "paragraphs")
    groups = components(near_paragraphs(texts.select("text"), similarity)).toDF("code", "component")
    holders = places.groupBy("code").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    holders = holders.join(groups, "code", "left")
    shared = written(holders.where("component is not null or least != most").select(
        "code", F.coalesce("component", "code").alias("component"), "least", "most"), "shared-paragraphs")
    first = shared.groupBy("component").agg(F.min("least").alias("first"), F.max("most").alias("last")).where("first != last")
    found = places.join(shared.join(first, "component").select("code", "first"), "code")
    part = F.struct("start", (F.col("start") + F.col("size")).alias("end"), (F.col("first") < F.col("id")).alias("later"))
    own = found.groupBy("id").agg(F.min("first").alias("first_id"), F.array_sort(F.collect_set(part)).alias("parts"))
    ranged = own.select(F.col("id").alias(id), "first_id", F.expr(_joined("parts")).alias("ranges"),
                        F.expr(_joined("filter(parts, p -> p.later)")).alias("removed"))
    return ranged.where(F.size("ranges") > 0)


def _joined(parts: str) -> str:
    """SQL for the ranges of sorted parts, joined where they touch, without those of few words."""
    return f"""filter(aggregate({parts}, cast(array() as array<struct<start:int,end:int>>), (done, r) ->
        if(size(done) > 0 and element_at(done, -1).end >= r.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, r.end)))),
           concat(done, array(named_struct('start', r.start, 'end', r.end))))), r -> r.end - r.start >= {LEAST_WORDS})"""
