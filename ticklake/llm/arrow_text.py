"""Whole text columns as arrays: words, shingles and hashes without one Python object per word.

Text arrives in Arrow batches. They are handled in slices of a few megabytes and
their UTF-8 bytes in still smaller blocks, so memory does not follow the batch
size; a text longer than a block makes a block of its own. Null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 18
SLICE_BYTES = 4 << 20

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32

#: Bytes of words set apart by white space (space, tab, line feed, vertical tab, form feed, carriage return).
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of ASCII letters and digits and of everything beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    """Returns freed memory to the system. Python workers live on through many stages and would keep the most that any took."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``size`` bytes on average."""
    step = max(1, int(len(batch) * size / max(batch.get_total_buffer_size(), 1)))
    for i in range(0, len(batch), step):
        yield batch.slice(i, step)


def annotate(df: DataFrame, text: str | list[str], keep: list[str], fields: list[T.StructField],
             function: Callable[..., list]) -> DataFrame:
    """The columns ``keep`` of ``df`` and, per row, what ``function`` makes of its column or columns ``text``.

    ``function`` takes the columns of some rows and returns an array of the same
    length for each of ``fields``. Columns of ``df`` that are neither kept nor
    used never reach Python, so their names cannot clash with the new ones.
    """
    used = [text] if isinstance(text, str) else text
    names = [*keep, *(c for c in used if c not in keep)]
    at, n = [names.index(c) for c in used], len(keep)
    schema = T.StructType([*(df.schema[c] for c in keep), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch):
                made = [pa.array(x) if isinstance(x, np.ndarray) else x for x in function(*(own.column(i) for i in at))]
                yield pa.RecordBatch.from_arrays([*own.columns[:n], *made], names=schema.names)
            give_back()

    return df.select(*[F.col(quoted(c)) for c in names]).mapInArrow(run, schema)


@dataclass
class Block:
    """Rows ``first`` to ``first + rows`` of a text column: lower-cased bytes and each row's offsets in them."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES, lower: bool = True) -> Iterator[Block]:
    """The column's texts in blocks of about ``size`` bytes, A-Z lower-cased (other letters stay)."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, at, raw = column.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        own = data[offsets[i]:offsets[j]]
        yield Block(i, j - i, _lower[own] if lower else own, offsets[i:j + 1] - offsets[i])
        i = j


@dataclass
class Words:
    """The words of a block in text order: the row each belongs to and its byte range."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def words(block: Block, letters: np.ndarray) -> Words:
    """Maximal runs of bytes in ``letters``; no word reaches over the end of its text."""
    if not len(block.data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    inside = letters[block.data]
    filled = block.offsets[:-1] < block.offsets[1:]
    head, last = block.offsets[:-1][filled], block.offsets[1:][filled] - 1
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[head], closes[last] = inside[head], inside[last]
    start = np.flatnonzero(opens)
    return Words(np.searchsorted(block.offsets, start, side="right") - 1, start, np.flatnonzero(closes) + 1)


def cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.StringArray:
    """Byte ranges of ``data`` as texts; a range must not part a character."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def added_up(parts: list[tuple], counts: int) -> tuple:
    """Several parts as one with a single row for each key, in the order of keys.

    A part holds the keys, then ``counts`` arrays to add up, then texts that equal keys share.
    """
    columns = list(zip(*parts))
    key = np.concatenate(columns[0])
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]]) if len(key) else order
    sums = [np.add.reduceat(np.concatenate(c)[order], first) if len(key) else np.concatenate(c) for c in columns[1:1 + counts]]
    kept = pa.array(order[first])
    return key[order[first]], *sums, *[pa.chunked_array(c).take(kept).combine_chunks() for c in columns[1 + counts:]]


_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 16


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * _STEP, base, np.uint64)]))


_power, _inverse = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(block: Block, found: Words) -> np.ndarray:
    """A 64-bit code for each word, equal for equal bytes wherever they stand.

    A code is the word's value as a polynomial over its bytes modulo 2**64, then
    mixed. Two of a billion different words share a code with a chance of 3%.
    """
    codes = np.zeros(len(found.start), np.uint64)
    i = 0
    while i < len(codes):
        base = found.start[i]
        j = int(np.searchsorted(found.end, base + 2 * _STEP, side="right"))
        if j <= i:  # one word longer than the table of powers
            total = 0
            for k in range(0, int(found.end[i] - base), _STEP):
                part = block.data[base + k:min(base + k + _STEP, found.end[i])]
                value = int(((part + np.uint64(1)) * _power[:len(part)]).sum(dtype=np.uint64))
                total += value * pow(_BASE, k, 1 << 64)
            codes[i] = total % (1 << 64)
            i += 1
            continue
        part = block.data[base:found.end[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _power[:len(part)], out=sums[1:])
        lo, hi = found.start[i:j] - base, found.end[i:j] - base
        codes[i:j] = (sums[hi] - sums[lo]) * _inverse[lo]
        i = j
    return mixed(codes)


def shingle_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of ``n`` words, one for each start; runs may reach over the end of a text."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + codes[k:len(codes) - n + 1 + k]
    return mixed(total)


_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many byte ranges of ``data`` at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    four = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    at, total = start.copy(), np.full(len(start), np.uint64(seed) + _P5, np.uint64)
    long = np.flatnonzero(end - start >= 32)
    if len(long):
        seeds = [(seed + int(_P1) + int(_P2)) % (1 << 64), (seed + int(_P2)) % (1 << 64), seed, (seed - int(_P1)) % (1 << 64)]
        lanes = np.repeat(np.array(seeds, np.uint64)[:, None], len(long), axis=1)
        live = np.arange(len(long))
        while len(live):
            rows = long[live]
            for k in range(4):
                lanes[k, live] = _turn(lanes[k, live] + eight[at[rows] + 8 * k] * _P2, 31) * _P1
            at[rows] += 32
            live = live[end[rows] - at[rows] >= 32]
        merged = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
        for k in range(4):
            merged = (merged ^ (_turn(lanes[k] * _P2, 31) * _P1)) * _P1 + _P4
        total[long] = merged
    total += (end - start).astype(np.uint64)
    while len(rows := np.flatnonzero(end - at >= 8)):
        total[rows] = _turn(total[rows] ^ (_turn(eight[at[rows]] * _P2, 31) * _P1), 27) * _P1 + _P4
        at[rows] += 8
    if len(rows := np.flatnonzero(end - at >= 4)):
        total[rows] = _turn(total[rows] ^ (four[at[rows]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        at[rows] += 4
    while len(rows := np.flatnonzero(end > at)):
        total[rows] = _turn(total[rows] ^ (padded[at[rows]].astype(np.uint64) * _P5), 11) * _P1
        at[rows] += 1
    total = (total ^ (total >> np.uint64(33))) * _P2
    total = (total ^ (total >> np.uint64(29))) * _P3
    return total ^ (total >> np.uint64(32))
