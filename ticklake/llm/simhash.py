"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` are found by meeting in the middle: two of them
have a common variant that lies within half the distance of either. A whole
fingerprint has 2,081 variants within two bits, so the search first looks at its
halves: of two fingerprints within four bits, one half differs in two bits at
most, and both halves lie within one bit of a common variant. That takes 66
variants for a fingerprint. Those that share one are compared in full. Where a
variant gathers many fingerprints, as a large group of near copies does, its
members go on to the variants of the whole fingerprint instead: any two that
share one of those are linked without a comparison, so each is linked to the
smallest and no group is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.arrow_text import SPACED, annotate, blocks, words, xxh64
from ticklake.llm.components import components, written

#: Fingerprints on one half variant that are compared with each other; larger groups take whole variants.
FEW = 8


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if over half of its shingles' XXH64 values have it set.

    Words are runs without white space, A-Z lower-cased; a shingle is ``shingle``
    words joined by single spaces, a text of fewer words makes one. No words: 0.
    """
    out = np.zeros(len(column), np.uint64)
    for block in blocks(column):
        found = words(block, SPACED)
        if not len(found.row):
            continue
        inside = SPACED[block.data]
        kept = inside.copy()
        kept[1:] |= inside[:-1]  # the first blank after a word stays
        place = np.cumsum(kept) - 1
        plain = np.where(inside, block.data, np.uint8(32))[kept]
        size = np.bincount(found.row, minlength=block.rows)
        first = np.cumsum(size) - size
        span = np.minimum(size, shingle)[found.row]
        opens = np.flatnonzero(np.arange(len(found.row)) - first[found.row] + span <= size[found.row])
        hashes = xxh64(plain, place[found.start[opens]], place[found.end[opens + span[opens] - 1] - 1] + 1, 42)
        rows, start, n = np.unique(found.row[opens], return_index=True, return_counts=True)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, start, axis=0, dtype=np.int32)
        out[block.first + rows] = np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def _masks(bits: int, radius: int) -> np.ndarray:
    return np.array([sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(bits), r)], np.uint64)


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns.values()], names=list(columns))


def _variants(radius: int, halves: bool) -> Callable:
    """All values within ``radius`` bits of each fingerprint, or of its two halves."""
    masks = _masks(32 if halves else 64, radius)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for i in range(0, len(prints), step := max(1, 300_000 // len(masks))):
                own = prints[i:i + step]
                for half in (0, 1) if halves else (None,):
                    part = own if half is None else (own >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
                    keys = (part[:, None] ^ masks).ravel()
                    if half:
                        keys |= np.uint64(1 << 32)
                    yield _table(key=keys, fp=np.repeat(own, len(masks)))

    return run


def _compared(max_bits: int) -> Callable:
    """Links between the few fingerprints of one key; (x, x) for each x of a key that has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = fp = np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            fp = np.concatenate([fp, batch.column(1).to_numpy()])
            found = []
            for k in range(1, min(FEW + 2, len(key))):
                i = np.flatnonzero(key[k:] == key[:-k])
                if k > FEW:
                    ends = np.unique(np.concatenate([fp[i], fp[i + k]]))
                    found.append(np.stack([ends, ends]))
                else:
                    i = i[np.bitwise_count((fp[i] ^ fp[i + k]).view(np.uint64)) <= max_bits]
                    found.append(np.stack([np.minimum(fp[i], fp[i + k]), np.maximum(fp[i], fp[i + k])]))
            if found:
                pairs = np.unique(np.concatenate(found, axis=1), axis=1)
                yield _table(a=pairs[0], b=pairs[1])
            key, fp = key[-FEW - 1:], fp[-FEW - 1:]

    return run


def _starred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A link from each fingerprint to the smallest that shares its key; rows come sorted by key and fingerprint."""
    last = head = None
    for batch in batches:
        key, fp = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(key):
            continue
        opens = np.concatenate([[last is None or key[0] != last], key[1:] != key[:-1]])
        start = np.maximum.accumulate(np.where(opens, np.arange(len(key)), -1))
        least = np.where(start < 0, head if head is not None else 0, fp[start])
        last, head = key[-1], least[-1]
        pairs = np.unique(np.stack([least, fp])[:, least != fp], axis=1)
        yield _table(a=pairs[0], b=pairs[1])


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all of the distinct ``fp`` within ``max_bits`` bits of each other.

    Not every pair has a link of its own: within a large group some are joined through a third.
    """
    half = max_bits // 2
    met = written(
        prints.select("fp").mapInArrow(_variants((half + 1) // 2, True), "key long, fp long")
        .repartition("key").sortWithinPartitions("key", "fp").mapInArrow(_compared(max_bits), "a long, b long")
        .distinct(), "simhash-links")
    crowded = (
        met.where("a = b").select(F.col("a").alias("fp")).repartition("fp")
        .mapInArrow(_variants((max_bits + 1) // 2, False), "key long, fp long")
        .repartition("key").sortWithinPartitions("key", "fp").mapInArrow(_starred, "a long, b long"))
    return met.where("a != b").union(crowded).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    Documents belong together if a chain of fingerprints links them, each within
    ``max_bits`` bits of the next; ``component_id`` is the smallest id in the
    chain. Texts that are null, empty or without words have fingerprint zero and
    are linked like any other; repeated rows stay, with equal results. A null id
    counts only if no other id is in the component. An empty table gives none.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    kept = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    prints = written(
        annotate(kept, "text", ["id"], [T.StructField("fp", T.LongType())],
                 lambda column: [fingerprints(column, shingle).view(np.int64)]), "fingerprints")
    alike = prints.groupBy("fp").agg(F.min("id").alias("least"))
    joined = components(close_fingerprints(alike, max_bits)).withColumnRenamed("node", "fp")
    groups = alike.join(joined, "fp", "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(names, "component").select("fp", "component_id"), "fp").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
