"""The nearest other vectors of many query vectors, by largest inner product.

An extra coordinate gives all vectors one length, so that the largest inner
product is the smallest distance. Vectors are dealt into lists around centres
fitted on a sample; every vector is indexed. A query is compared within the lists
whose centres lie nearest, as many as the sample's own neighbours call for: few if
the vectors form groups, most of them if they have no structure.

Within a list, the vectors stand randomly rotated and in blocks of columns. After
each block the distance so far foretells the whole one; where that lies beyond the
query's nearest vectors found, by more than chance explains, the vector is abandoned.
Vectors that are left get their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.components import written

#: Vectors that the centres are fitted on, and rows a list holds on average. The sample limits the number of lists:
#: beyond about ``SAMPLE * LIST / 16`` rows lists grow with the table.
SAMPLE = 50_000
LIST = 2_000
#: Rows of a list, and queries, that one task compares at most (on average).
TOGETHER = 20_000
#: Neighbours of sampled vectors that the probed lists must hold.
RECALL = 0.97
#: Columns in a block, and the test's strictness: larger values abandon less.
COLUMNS = 16
STRICT = 2.1
ROWS_AT_ONCE, QUERIES_AT_ONCE = 2_048, 128


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class Lists:
    """Centres of the lists of vectors with one number of columns, how many blocks each is dealt into, and how many to probe."""

    longest: float
    turn: np.ndarray
    centres: np.ndarray
    blocks: np.ndarray
    probes: int
    markers: np.ndarray

    def raised(self, rows: np.ndarray) -> np.ndarray:
        """Rotated vectors with the coordinate that gives them all one length."""
        rows = rows / self.longest
        extra = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", rows, rows), 0))
        return np.column_stack([rows, extra]) @ self.turn

    def asked(self, rows: np.ndarray) -> np.ndarray:
        """Rotated queries of length one; the coordinate of length is 0."""
        return (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ self.turn[:-1]


def _order(lists: Lists, queries: np.ndarray) -> np.ndarray:
    """For each query all lists, nearest first."""
    return np.argsort(np.einsum("ij,ij->i", lists.centres, lists.centres) - 2 * lists.asked(queries) @ lists.centres.T, axis=1, kind="stable")


def _nearest_list(lists: Lists, raised: np.ndarray) -> np.ndarray:
    return np.argmin(np.einsum("ij,ij->i", lists.centres, lists.centres) - 2 * raised @ lists.centres.T, axis=1)


def fit(sample: np.ndarray, longest: float, share: float, top: int, seed: int = 0) -> Lists:
    """Lists for a table of which each row of the sample stands for ``share`` rows."""
    random = np.random.default_rng(seed)
    turn = np.linalg.qr(random.standard_normal((sample.shape[1] + 1,) * 2))[0]
    sample = sample[random.permutation(len(sample))]
    count = int(np.clip(len(sample) * share / LIST, 1, max(1, len(sample) // 16)))
    lists = Lists(longest, turn, np.zeros((count, len(turn))), np.ones(count, np.int64), 1, sample[:ROWS_AT_ONCE])
    raised = lists.raised(sample)
    lists.centres = raised[:count].copy()
    for _ in range(8):
        own = _nearest_list(lists, raised)
        size = np.bincount(own, minlength=count)
        sums = np.zeros_like(lists.centres)
        np.add.at(sums, own, raised)
        lists.centres[size > 0] = sums[size > 0] / size[size > 0, None]
    own = _nearest_list(lists, raised)
    while count > 1 and (size := np.bincount(own, minlength=count)).min() < top:  # a query's nearest list must hold enough rows
        lists.centres, count = np.delete(lists.centres, size.argmin(), axis=0), count - 1
        own = _nearest_list(lists, raised)
    lists.blocks = np.maximum(1, np.ceil(np.bincount(own, minlength=count) * share / TOGETHER)).astype(np.int64)
    queries = sample[:256]
    near = queries @ sample.T
    np.fill_diagonal(near, -np.inf)
    best = np.argsort(-near, axis=1)[:, :top]
    place = np.argsort(_order(lists, queries), axis=1)  # of each list in the query's order
    needed = np.sort(np.take_along_axis(place, own[best], axis=1).ravel())
    lists.probes = int(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1
    return lists


def _best(query: np.ndarray, score: np.ndarray, id: np.ndarray, top: int) -> np.ndarray:
    """Places of each query's ``top`` entries by score, then by id."""
    order = np.lexsort((id, -score, query))
    own = query[order]
    first = np.searchsorted(own, own)
    return order[np.arange(len(own)) - first < top]


def scan(lists: Lists, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """``query, row, score`` of the ``top`` rows nearest to each query, without most that lie below its ``bound`` (a score)."""
    raised, asked = lists.raised(rows), lists.asked(queries)
    columns = raised.shape[1]
    edges = [*range(0, columns, COLUMNS), columns]
    length = np.linalg.norm(queries, axis=1) * lists.longest
    out = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        own = slice(start, start + QUERIES_AT_ONCE)
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        limit = bound[own].copy()
        for at in range(0, len(rows), ROWS_AT_ONCE):
            x, y = raised[at:at + ROWS_AT_ONCE], asked[own]
            far = np.maximum(2 - 2 * limit / length[own], 0) + 1e-9  # squared distance of the query's last neighbour so far
            query, row, gone = np.repeat(np.arange(len(y)), len(x)), np.tile(np.arange(len(x)), len(y)), None
            for a, b in zip(edges, edges[1:]):
                if gone is None:
                    gone = (np.einsum("ij,ij->i", y[:, a:b], y[:, a:b])[:, None] + np.einsum("ij,ij->i", x[:, a:b], x[:, a:b])
                            - 2 * y[:, a:b] @ x[:, a:b].T).ravel()
                else:
                    apart = x[row, a:b] - y[query, a:b]
                    gone = gone + np.einsum("ij,ij->i", apart, apart)
                chance = (1 + STRICT / np.sqrt(b)) ** 2 if b < columns else 1
                near = gone * columns / b <= far[query] * chance
                query, row, gone = query[near], row[near], gone[near]
            score = (rows[at + row] * queries[start + query]).sum(axis=1)
            kept = tuple(np.concatenate(pair) for pair in zip(kept, (query, at + row, score)))
            best = _best(kept[0], kept[2], ids[kept[1]], top)
            kept = tuple(c[best] for c in kept)
            full = np.bincount(kept[0], minlength=len(y)) == top
            last = np.full(len(y), np.inf)
            np.minimum.at(last, kept[0], kept[2])
            limit = np.where(full, np.maximum(limit, last), limit)
        out.append((start + kept[0], *kept[1:]))
    return tuple(np.concatenate(c) for c in zip(*out))


def sound(vector: Column) -> Column:
    """Whether a vector has values, none of them null or not finite, and not all zero."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    return F.coalesce(usable, F.lit(False))


def _found(alike: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    """``query, ids, score``: rows of ``alike`` near each query, the ``top`` nearest of each list among them."""
    size, longest, rows = F.size("vector"), F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x), alike.count()
    lengths = {r[0]: float(np.sqrt(r[1])) for r in alike.groupBy(size).agg(F.max(longest)).collect()}
    sample = alike.select("vector", size.alias("n")).where(F.rand(0) < SAMPLE / max(rows, 1)).limit(SAMPLE).toArrow()
    share = rows / max(len(sample), 1)
    known = {}
    for n, longest in lengths.items():
        own = sample.filter(pc.equal(sample["n"], n))
        known[n] = fit(_rows(own["vector"]) if len(own) else np.eye(1, n) * longest, longest, share, top)
    rounds = max(1, -(-asked.count() // TOGETHER))  # each list meets the queries in so many groups

    def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        sizes = pc.list_value_length(batch["vector"])
        for n in pc.unique(sizes).to_pylist():
            own = batch.filter(pc.equal(sizes, n))
            yield n, own, _rows(own["vector"])

    def dealt(own: pa.RecordBatch, row: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        part = own.take(pa.array(row))
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *part.columns], names=["n", "list", "block", "round", *part.schema.names])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, own, vectors in by_size(batch):
                at = _nearest_list(known[n], known[n].raised(vectors))
                block = own["mixed"].to_numpy() % known[n].blocks[at]
                for k in range(rounds):
                    yield dealt(own, np.arange(len(at)), [np.full(len(at), n), at, block, np.full(len(at), k)])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, own, vectors in by_size(batch):
                if n not in known:
                    continue
                near = np.sort(vectors @ known[n].markers.T, axis=1)
                bound = near[:, -top] if near.shape[1] >= top else np.full(len(near), -np.inf)
                probed = _order(known[n], vectors)[:, :known[n].probes]
                bounds = np.repeat(bound[:, None], probed.shape[1], axis=1)
                bounds[:, 0] = -np.inf  # the nearest list answers whatever it holds
                row, at = np.repeat(np.arange(len(vectors)), probed.shape[1]), probed.ravel()
                blocks = known[n].blocks[at]
                block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                row, at, bounds = (np.repeat(x, blocks) for x in (row, at, bounds.ravel()))
                for i in range(0, len(row), ROWS_AT_ONCE):
                    part = slice(i, i + ROWS_AT_ONCE)
                    out = dealt(own, row[part], [np.full(len(row[part]), n), at[part], block[part], own["mixed"].to_numpy()[row[part]] % rounds])
                    yield out.append_column("bound", pa.array(bounds[part]))

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return pa.table({"query": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        ids = rows["ids"].combine_chunks()
        query, row, score = scan(known[rows["n"][0].as_py()], _rows(rows["vector"]), pc.list_element(ids, 0).to_numpy(), _rows(queries["vector"]),
                                 queries["bound"].to_numpy(), top)
        return pa.table({"query": queries["query"].combine_chunks().take(pa.array(query)), "ids": ids.take(pa.array(row)), "score": score})

    keys = "n long, list long, block long, round long"
    mixed = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 40)).alias("mixed")
    vector = "vector array<double>"
    placed = alike.select("ids", "vector", mixed("ids")).mapInArrow(place, f"{keys}, ids array<long>, {vector}, mixed long")
    probing = asked.select("query", "vector", mixed("query")).mapInArrow(ask, f"{keys}, query long, {vector}, mixed long, bound double")
    by = ["n", "list", "block", "round"]
    return placed.groupBy(*by).cogroup(probing.groupBy(*by)).applyInArrow(compare, "query long, ids array<long>, score double")


def nearest(table: DataFrame, queries: Column, top: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` other rows with the largest inner product, for each row for which ``queries`` holds.

    Ranks go by score, then by id. Null, empty and zero vectors and those with null or non-finite values neither ask nor answer, nor do rows
    without an id; only vectors with equally many columns are compared. A query has fewer rows if there are fewer others, and an empty table gives none.

    Equal vectors are compared once: of many copies only the first ``top + 1`` ids can be among the nearest.
    """
    rows = table.where(sound(F.col(vector)) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    alike = written(rows.select("id", "vector").distinct().withColumn("k", first).where(F.col("k") <= top + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct()
    asked = written(asking.groupBy("vector").agg(F.min("query_id").alias("query")), "queries")
    best = lambda c: F.row_number().over(Window.partitionBy(c).orderBy(F.desc("score"), "vec_id"))
    found = _found(alike, asked, top + 1).select("query", F.explode("ids").alias("vec_id"), "score")
    found = found.withColumn("rank", best("query")).where(F.col("rank") <= top + 1).drop("rank")
    own = asking.join(asked, "vector").select("query_id", "query").join(found, "query").where("vec_id != query_id")
    return own.withColumn("rank", best("query_id")).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
