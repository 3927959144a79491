"""Embeddings that nearly point the same way, found in the leaves of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection. Vectors close to a split go to both sides, so that few near pairs
are parted, and the trees differ, so that hardly any is parted in all. The
splits are fitted on at most ``SAMPLE`` vectors; every vector is indexed. Equal
vectors are indexed once. A crowd that no split parts stays one leaf, compared
block by block in tasks of bounded size. Leaves return how many links each vector
has and one link to hold it to its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import components, written

TREES = 4
SAMPLE = 50_000
LEAF = 2_000
COMPARED = 2_048


def _unit(column: pa.Array) -> np.ndarray:
    """The batch's vectors, all of one length, scaled to length one in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow(sample: np.ndarray, depth: int, margin: float, random: np.random.Generator, share: float) -> tuple | int:
    """A tree of (direction, median, smaller side, larger side). A leaf is the number of blocks it is compared in.

    ``share`` is the number of blocks that one row of the sample stands for.
    """
    if depth and len(sample) >= 8:
        direction = random.standard_normal(sample.shape[1])
        direction /= np.linalg.norm(direction)
        at = sample @ direction
        median = float(np.median(at))
        small, large = sample[at <= median + margin], sample[at > median - margin]
        if len(small) + len(large) < 1.6 * len(sample):  # else most vectors would go to both sides
            return direction, median, grow(small, depth - 1, margin, random, share), grow(large, depth - 1, margin, random, share)
    return max(1, int(np.ceil(len(sample) * share)))


def leaves(tree: tuple | int, rows: np.ndarray, margin: float, own: np.ndarray | None = None, name: int = 1) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each leaf's number and blocks, and the rows that reach it; rows within ``margin`` of a split take both sides."""
    own = np.arange(len(rows)) if own is None else own
    if isinstance(tree, int):
        yield name, tree, own
        return
    direction, median, small, large = tree
    at = rows[own] @ direction
    yield from leaves(small, rows, margin, own[at <= median + margin], 2 * name)
    yield from leaves(large, rows, margin, own[at > median - margin], 2 * name + 1)


def _met(places: list[np.ndarray], others: list[np.ndarray], here: int) -> np.ndarray:
    """Which of the rows share a leaf before ``here`` with which of the others."""
    held = [(np.repeat(np.arange(len(x)), [len(p) for p in x]), np.concatenate(x)) for x in (places, others)]
    common = np.intersect1d(held[0][1], held[1][1])
    common = common[common < here]
    marks = []
    for (row, place), x in zip(held, (places, others)):
        mark = np.zeros((len(x), len(common)), np.float32)
        known = np.isin(place, common)
        mark[row[known], np.searchsorted(common, place[known])] = 1
        marks.append(mark)
    return marks[0] @ marks[1].T > 0


def _held_together(close: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """For the rows and the columns of ``close``: the smallest id that its links reach from each."""
    far = np.iinfo(np.int64).max
    while True:
        a_new = np.minimum(a, np.where(close, b, far).min(axis=1))
        b_new = np.minimum(b, np.where(close, a_new[:, None], far).min(axis=0))
        if (a_new == a).all() and (b_new == b).all():
            return [a, b]
        a, b = a_new, b_new


def compare(group: pa.Table, cosine: float) -> pa.Table:
    """Links between two blocks of a leaf, or within one: ``id``, ``others`` (rows linked to it) and ``root``, an id of its group.

    Links between vectors that an earlier leaf holds both are left to that leaf.
    """
    ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
    here, first, second = (group[c][0].as_py() for c in ("place", "one", "two"))
    rows, places = _unit(group["vector"].combine_chunks()), group["places"].to_numpy()
    others, ends = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    for i in range(0, len(left), COMPARED):
        for j in range(i if first == second else 0, len(right), COMPARED):
            x, y = left[i:i + COMPARED], right[j:j + COMPARED]
            close = rows[x] @ rows[y].T >= cosine
            once = first == second and i == j
            if once:
                np.fill_diagonal(close, False)
            some, any_ = close.any(axis=1), close.any(axis=0)
            if not some.any():
                continue
            x, y, close = x[some], y[any_], close[some][:, any_]
            close &= ~_met(list(places[x]), list(places[y]), here)
            others[x] += close @ copies[y]
            if not once:
                others[y] += close.T @ copies[x]
            for own, root in zip((x, y), _held_together(close, ids[x], ids[y])):
                ends.append(np.stack([ids[own], root])[:, root != ids[own]])
    linked = others > 0
    held = np.unique(np.concatenate(ends, axis=1), axis=1)
    return pa.table({"id": np.concatenate([ids[linked], held[0]]), "others": np.concatenate([others[linked], np.zeros(len(held[0]), np.int64)]),
                     "root": np.concatenate([ids[linked], held[1]])})


def close_vectors(vectors: DataFrame, cosine: float, trees: int = TREES, seed: int = 0, leaf: int = LEAF) -> DataFrame:
    """``id``, ``others`` and ``root`` of linked vectors, several rows for each; the sum of ``others`` is its number of links.

    ``vectors`` has ``id``, ``part``, ``vector`` and ``copies``, the rows that a vector stands for. Only vectors of one part are compared.
    """
    rows = vectors.count()
    sample = vectors.where(F.rand(seed) < SAMPLE / max(rows, 1)).select("vector", F.size("vector").alias("n")).limit(SAMPLE).toArrow()
    depth = max(0, int(np.ceil(np.log2(max(rows, 1) / leaf))))
    share = rows / max(len(sample), 1) / (2 * leaf)
    forests = {}
    for n in set(sample["n"].to_pylist()):
        own = _unit(sample.filter(pc.equal(sample["n"], n))["vector"].combine_chunks())
        margin = 0.5 * np.sqrt((2 - 2 * cosine) / n)  # half the usual distance of a near pair along a random direction
        forests[n] = margin, [grow(own, depth, margin, np.random.default_rng([seed, t]), share) for t in range(trees)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.list_value_length(batch["vector"])
            for n in pc.unique(size).to_pylist():
                own = batch.filter(pc.equal(size, n))
                rows = _unit(own["vector"])
                margin, forest = forests.get(n, (0.0, [1]))
                found = [(t << 40 | name, blocks, held) for t, tree in enumerate(forest)
                         for name, blocks, held in leaves(tree, rows, margin) if len(held)]
                row = np.concatenate([held for _, _, held in found])
                order = np.argsort(row, kind="stable")
                at = np.repeat([place for place, _, _ in found], [len(held) for _, _, held in found])[order]
                own = own.append_column("places", pa.ListArray.from_arrays(
                    np.searchsorted(row[order], np.arange(len(rows) + 1)).astype(np.int32), pa.array(at, pa.int64())))
                mixed = own["order"].to_numpy()
                for place, blocks, held in found:
                    block = mixed[held] % blocks
                    for other in range(blocks):
                        part = own.take(pa.array(held))
                        extra = [np.full(len(held), place), block, np.minimum(block, other), np.maximum(block, other)]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, extra), *part.columns], names=["place", "block", "one", "two", *part.schema.names])

    placed = vectors.select("id", "part", "vector", "copies", F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("order")).mapInArrow(
        place, "place long, block long, one long, two long, id long, part string, vector array<float>, copies long, order long, places array<long>")
    return placed.groupBy("place", "one", "two", "part", F.size("vector")).applyInArrow(
        lambda group: compare(group, cosine), "id long, others long, root long")


def near_vectors(table: DataFrame, cosine: float = 0.93, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 leaf: int = LEAF) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows are linked if their labels are equal and their vectors' cosine is at
    least ``cosine``. Rows whose label or vector is null, and vectors that are
    empty, zero or hold null or non-finite values, are linked with nothing.
    ``component_id`` is the smallest id reachable by links, the row's own
    included; a row is kept if that is its own id. Trees part the vectors down to about ``leaf`` rows.
    An empty table gives no rows.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col(id).alias("id"), F.col(vector).cast("array<float>").alias("vector"), F.col(label).cast("string").alias("part"))
    usable = F.coalesce(F.col("part").isNotNull() & F.col("id").isNotNull() & sound, F.lit(False))
    alike = written(rows.where(usable).groupBy("part", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = written(close_vectors(alike, cosine, leaf=leaf), "vector-links")
    links = found.groupBy(F.col("id").alias("a")).agg(F.sum("others").alias("others"))
    groups = components(found, "id", "root")
    known = alike.join(links, alike.id == links.a, "left").join(groups, alike.id == groups.node, "left").select(
        "part", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where(usable).join(known, ["part", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).select(F.col("id").alias(id), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
