"""Benchmark passages inside training texts, found with one word index for each shard of texts.

A shard is a block of whole texts. Only runs of words that all occur in the
benchmark can hold one of its phrases, so the index covers those runs, as
numbers of a vocabulary that the benchmark fixes. The phrases travel to the
tasks; a benchmark beyond ``PART_BYTES`` is searched in parts, one pass each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.arrow_text import ALNUM, annotate, blocks, quoted, word_codes, words
from ticklake.llm.fm_index import FmIndex

WINDOW = 10
SHARD_BYTES = 2 << 20
PART_BYTES = 4 << 20
RANGES = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@dataclass
class Phrases:
    """Distinct windows of benchmark words as numbers of ``vocabulary``, and the items that hold each."""

    vocabulary: np.ndarray
    windows: np.ndarray
    length: np.ndarray
    items: list[list[str]]


def phrases(items: list[tuple[str, str]], window: int = WINDOW) -> Phrases:
    """All runs of ``window`` words of the items; an item of fewer words, but not none, is one run."""
    codes = []
    for block in blocks(pa.array([text for _, text in items], pa.large_string())):
        found = words(block, ALNUM)
        code = word_codes(block, found)
        codes += np.split(code, np.searchsorted(found.row, np.arange(1, block.rows)))
    vocabulary = np.unique(np.concatenate(codes)) if codes else np.zeros(0, np.uint64)
    holders: dict[bytes, set[str]] = {}
    for (item, _), code in zip(items, codes):
        symbols = np.searchsorted(vocabulary, code).astype(np.int32) + 1
        for i in range(max(1, len(symbols) - window + 1)) if len(symbols) else ():
            own = symbols[i:i + window]
            row = np.concatenate([np.zeros(window - len(own), np.int32), own])
            holders.setdefault(row.tobytes(), set()).add(item)
    windows = np.frombuffer(b"".join(holders), np.int32).reshape(-1, window)
    return Phrases(vocabulary, windows, (windows > 0).sum(axis=1), [sorted(x) for x in holders.values()])


def _hits(column: pa.Array, known: Phrases) -> tuple[np.ndarray, list, list]:
    """Per text: its number of words, the word ranges inside occurrences, and the items that occur."""
    n_words, ranges, items = np.zeros(len(column), np.int64), [[] for _ in column], [set() for _ in column]
    for block in blocks(column, SHARD_BYTES):
        found = words(block, ALNUM)
        n_words[block.first:block.first + block.rows] = np.bincount(found.row, minlength=block.rows)
        if not len(found.row) or not len(known.windows):
            continue
        code = word_codes(block, found)
        near = np.minimum(np.searchsorted(known.vocabulary, code), len(known.vocabulary) - 1)
        symbol = np.where(known.vocabulary[near] == code, near + 1, 0)
        edge = np.concatenate([[True], (np.diff(found.row) != 0) | (np.diff(symbol > 0)), [True]])
        start = np.flatnonzero(edge)
        size = np.diff(start)
        held = (symbol[start[:-1]] > 0) & (size >= known.length.min())
        if not held.any():
            continue
        start, size = start[:-1][held], size[held]
        place = np.repeat(start - np.cumsum(size + 1) + size + 1, size + 1) + np.arange((size + 1).sum())
        text = symbol[np.minimum(place, len(symbol) - 1)]
        text[np.cumsum(size + 1) - 1] = 0
        phrase, at = FmIndex(text).search(known.windows, known.length)
        if not len(at):
            continue
        first = place[at]
        cover = np.zeros(len(symbol) + 1, np.int32)
        np.add.at(cover, first, 1)
        np.add.at(cover, first + known.length[phrase], -1)
        hit = np.cumsum(cover)[:-1] > 0
        row = found.row
        opens = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (np.diff(row) != 0)]))
        closes = np.flatnonzero(hit & np.concatenate([~hit[1:] | (np.diff(row) != 0), [True]])) + 1
        begin = np.searchsorted(row, row[opens])
        for r, a, b in zip((row[opens] + block.first).tolist(), (opens - begin).tolist(), (closes - begin).tolist()):
            ranges[r].append({"start": a, "end": b})
        for r, p in np.unique(np.stack([row[first] + block.first, phrase]), axis=1).T.tolist():
            items[r].update(known.items[p])
    return n_words, ranges, [sorted(x) for x in items]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                   item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The columns ``keep`` (default: ``doc_id``), ``n_words``, ``ranges`` and ``items`` for every document.

    ``ranges`` are the word ranges (from 0, end excluded) covered by occurrences
    of benchmark windows, merged where they overlap or touch; ``items`` are the
    ids, as text, of the items whose windows occur. Case of A-Z and everything
    between words is ignored. Null and empty texts have no words and no hits;
    an empty benchmark finds nothing; an item without an id counts under "".
    """
    keep = keep or ["doc_id"]
    test = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    parts = 1 + (test.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    names = [f"k{i}" for i in range(len(keep))]
    found = docs.select(*[F.col(quoted(c)).alias(k) for c, k in zip(keep, names)], F.col(quoted(text)).alias("text"))
    for part in range(parts):
        own = test.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()  # about PART_BYTES at most
        fields = [T.StructField(f"n{part}", T.LongType()), T.StructField(f"ranges{part}", RANGES),
                  T.StructField(f"items{part}", T.ArrayType(T.StringType()))]
        carried = [c for c in found.columns if c != "text" or part < parts - 1]
        found = annotate(found, "text", carried, fields, partial(_columns, known=phrases([tuple(r) for r in own], window)))
    together = {x: ", ".join(f"{x}{p}" for p in range(parts)) for x in ("ranges", "items")}
    return found.select(*names, "n0", F.expr(_MERGED.format(**together)), F.expr(
        "array_sort(array_distinct(flatten(array({items}))))".format(**together))).toDF(*keep, "n_words", "ranges", "items")


def _columns(column: pa.Array, known: Phrases) -> list:
    n_words, ranges, items = _hits(column, known)
    return [n_words, pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            pa.array(items, pa.list_(pa.string()))]


#: Sorted ranges, joined where they overlap or touch.
_MERGED = """aggregate(array_sort(flatten(array({ranges}))), cast(array() as array<struct<start:int,end:int>>), (done, r) ->
    if(size(done) > 0 and element_at(done, -1).end >= r.start,
       concat(slice(done, 1, size(done) - 1), array(named_struct(
           'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, r.end)))),
       concat(done, array(r))))"""


def without_ranges(docs: DataFrame, text: str, ranges: str, keep: list[str], name: str,
                   letters: np.ndarray = ALNUM) -> DataFrame:
    """The columns ``keep`` and ``name``: each text without the words in ``ranges`` and what stands between them.

    ``letters`` are the bytes that words are made of. Null ranges remove nothing; null texts stay null.
    """

    def cut(column: pa.Array, spans: pa.Array) -> list:
        out = column.to_pylist()
        for i, own in enumerate(spans.to_pylist()):
            if own and out[i] is not None:
                block = next(blocks(column.slice(i, 1)))
                found, raw, kept, last = words(block, letters), out[i].encode(), [], 0
                for r in own:
                    kept.append(raw[last:found.start[r["start"]]])
                    last = found.end[r["end"] - 1]
                out[i] = b"".join([*kept, raw[last:]]).decode()
        return [pa.array(out, column.type)]

    return annotate(docs, [text, ranges], keep, [T.StructField(name, T.StringType())], cut)
