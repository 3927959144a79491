"""Log-probabilities of whole texts under a log-bilinear neural language model.

The model predicts a word's symbol from the two words before: the ``FREQUENT``
commonest words and the end of a text have symbols of their own, all others share
one with the words that open with the same two bytes. Within a shared symbol a
word's chance follows its smoothed count, so the chances of all words add up to
one. Every task trains on its own texts by noise-contrastive estimation; the
tasks' parameters are then averaged, weighted by their tokens.

Word counts are those of the whole corpus and too many to hand to every task.
Texts are dealt into blocks of about ``BLOCK`` bytes, and each block gets the
counts of its own words through a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.arrow_text import SPACED, blocks, word_codes, words
from ticklake.llm.components import written

FREQUENT = 2048
OPENINGS = 512
WIDTH = 32
NOISE = 32
BATCH = 8192
BLOCK = 8 << 20
CHUNKS = 64
SMOOTH = 0.1


@dataclass(frozen=True)
class Vocabulary:
    """Codes of the frequent words, counts by symbol, and the number of different words behind each."""

    codes: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    frequent: np.ndarray

    @property
    def end(self) -> int:
        return len(self.codes) + OPENINGS

    def symbols(self, codes: np.ndarray, opening: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return opening
        near = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[near] == codes, near, len(self.codes) + opening)


def _spoken(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple]:
    """For each block of texts: its rows, and row, code and opening of every word."""
    for block in blocks(column, size):
        found = words(block, SPACED)
        head = block.data[found.start].astype(np.int64) if len(found.start) else np.zeros(0, np.int64)
        after = np.minimum(found.start + 1, found.end - 1)
        second = np.where(found.end - found.start > 1, block.data[after] if len(after) else 0, 0)
        yield block.first, block.rows, found.row, word_codes(block, found), (head * 37 + second * 101) % OPENINGS


def _sequence(vocabulary: Vocabulary, rows: int, row: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, ...]:
    """The symbols of all texts with their ends, the two before each (``end + 1`` before a text), and the texts."""
    n = np.bincount(row, minlength=rows) + 1
    target = np.full(len(row) + rows, vocabulary.end, np.int64)
    target[np.arange(len(row)) + row] = symbol
    of = np.repeat(np.arange(rows), n)
    place = np.arange(len(target)) - np.repeat(np.cumsum(n) - n, n)
    one = np.where(place > 0, np.roll(target, 1), vocabulary.end + 1)
    two = np.where(place > 1, np.roll(target, 2), vocabulary.end + 1)
    return target, one, two, of


def _start(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Parameters at first: small random word vectors, and each symbol's share of the tokens as its bias."""
    random, n = np.random.default_rng(7), len(vocabulary.counts)
    share = (vocabulary.counts + SMOOTH) / (vocabulary.counts + SMOOTH).sum()
    return {"context": random.normal(0, 0.3, (n + 1, WIDTH)).astype(np.float32), "word": random.normal(0, 0.1, (n, WIDTH)).astype(np.float32),
            "one": np.eye(WIDTH, dtype=np.float32), "two": np.eye(WIDTH, dtype=np.float32) / 2, "bias": np.log(share).astype(np.float32)}


def _summed(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(at, column, n) for column in rows.T], axis=1).astype(np.float32)


class Trainer:
    """Noise-contrastive estimation with AdaGrad steps over batches of tokens that share their noise words."""

    def __init__(self, vocabulary: Vocabulary, rate: float = 0.1):
        self.now, self.rate, self.tokens = _start(vocabulary), rate, 0
        self.square = {k: np.full_like(v, 1e-6) for k, v in self.now.items()}
        share = np.exp(self.now["bias"].astype(np.float64))
        self.drawn, self.random = np.cumsum(share / share.sum()), np.random.default_rng(11)
        self.cost = (np.log(NOISE) + self.now["bias"]).astype(np.float32)

    def step(self, target: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        p, n = self.now, len(self.now["word"])
        noise = np.minimum(np.searchsorted(self.drawn, self.random.random(NOISE)), n - 1)
        near, far = p["context"] @ p["one"], p["context"] @ p["two"]
        told = near[one] + far[two]
        own, other = p["word"][target], p["word"][noise]
        right = np.einsum("ij,ij->i", told, own) + p["bias"][target] - self.cost[target]
        wrong = told @ other.T + p["bias"][noise] - self.cost[noise]
        right = (1 / (1 + np.exp(-right)) - 1) / len(target)
        wrong = 1 / (1 + np.exp(-wrong)) / len(target)
        slope = right[:, None] * own + wrong @ other
        by_one, by_two = _summed(one, slope, n + 1), _summed(two, slope, n + 1)
        word = _summed(target, right[:, None] * told, n)
        np.add.at(word, noise, wrong.T @ told)
        bias = np.bincount(target, right, n)
        np.add.at(bias, noise, wrong.sum(axis=0))
        slopes = {"context": by_one @ p["one"].T + by_two @ p["two"].T, "word": word, "bias": bias.astype(np.float32),
                  "one": p["context"].T @ by_one, "two": p["context"].T @ by_two}
        for k, g in slopes.items():
            self.square[k] += g * g
            p[k] -= self.rate * g / np.sqrt(self.square[k])
        self.tokens += len(target)


def _flat(parameters: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([parameters[k].ravel() for k in sorted(parameters)])


def _trained(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(vocabulary)
        for batch in batches:
            for _, rows, row, codes, opening in _spoken(batch.column(0)):
                target, one, two, _ = _sequence(vocabulary, rows, row, vocabulary.symbols(codes, opening))
                for i in range(0, len(target), BATCH):
                    trainer.step(target[i:i + BATCH], one[i:i + BATCH], two[i:i + BATCH])
        if trainer.tokens:
            parts = [x.tobytes() for x in np.array_split(_flat(trainer.now), CHUNKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS)), pa.array(parts), pa.array([trainer.tokens] * CHUNKS)],
                                             names=["chunk", "part", "tokens"])

    return run


def _averaged(group: pa.Table) -> pa.Table:
    weight = group["tokens"].to_numpy() / group["tokens"].to_numpy().sum()
    total = sum(w * np.frombuffer(x.as_py(), np.float32) for w, x in zip(weight, group["part"]))
    return pa.table({"chunk": group["chunk"][:1], "part": [total.astype(np.float32).tobytes()]})


def train(texts: DataFrame, vocabulary: Vocabulary) -> bytes:
    """The averaged parameters of a model of the column ``text``; those at the start if there is no text."""
    parts = texts.select("text").mapInArrow(_trained(vocabulary), "chunk long, part binary, tokens long").groupBy("chunk").applyInArrow(
        _averaged, "chunk long, part binary").collect()  # CHUNKS rows of fixed size
    return b"".join(r.part for r in sorted(parts)) or _flat(_start(vocabulary)).tobytes()


@lru_cache(maxsize=1)
def _tables(flat: bytes, n: int) -> tuple[np.ndarray, ...]:
    """Scores of each symbol after each word at distance one and two, and the log of their sums for each two words."""
    shapes = {"bias": (n,), "context": (n + 1, WIDTH), "one": (WIDTH, WIDTH), "two": (WIDTH, WIDTH), "word": (n, WIDTH)}
    values, at, p = np.frombuffer(flat, np.float32), 0, {}
    for k in sorted(shapes):
        size = int(np.prod(shapes[k]))
        p[k], at = values[at:at + size].reshape(shapes[k]), at + size
    near = p["context"] @ p["one"] @ p["word"].T + p["bias"]
    far = p["context"] @ p["two"] @ p["word"].T
    top, more = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
    total = np.log(np.maximum(np.exp(near - top) @ np.exp(far - more).T, 1e-30)) + top + more.T
    return near, far, total


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words and ends in each batch of training texts; an end has the opening ``OPENINGS``."""
    for batch in batches:
        codes, openings, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], len(batch)
        for _, _, _, code, opening in _spoken(batch.column(0)):
            codes.append(code)
            openings.append(opening)
        code, first, n = np.unique(np.concatenate(codes), return_index=True, return_counts=True)
        opening = np.concatenate(openings)[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(code.view(np.int64), 0)), pa.array(np.append(opening, OPENINGS)), pa.array(np.append(n, ends))],
            names=["code", "opening", "n"])


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    """The symbols that the table of word counts gives: at most ``FREQUENT`` rows and one for each opening are collected."""
    known = counts.where(F.col("opening") < OPENINGS)
    top = known.orderBy(F.desc("n"), "code").limit(FREQUENT).collect()
    codes = np.array([r.code for r in top], np.int64).view(np.uint64)
    order = np.argsort(codes)
    frequent = np.array([r.n for r in top], np.int64)[order]
    total, kinds = np.zeros(OPENINGS + 1, np.int64), np.zeros(OPENINGS + 1, np.int64)
    for r in counts.groupBy("opening").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        total[r.opening], kinds[r.opening] = r.n, r.kinds
    for r in top:
        total[r.opening] -= r.n
        kinds[r.opening] -= 1
    return Vocabulary(codes[order], np.concatenate([frequent, total]), kinds, frequent)


def _scored(vocabulary: Vocabulary, flat: bytes, n_train: int, n_words: int):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        near, far, norm = _tables(flat, len(vocabulary.counts))
        codes = found["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        codes, counts = codes[order], found["n"].to_numpy()[order]
        spread = np.log10(vocabulary.counts[len(vocabulary.codes):-1] + SMOOTH * (vocabulary.kinds[:-1] + 1))
        column = docs["text"].combine_chunks()
        made = np.zeros((4, len(docs)))
        for first, rows, row, code, opening in _spoken(column):
            symbol = vocabulary.symbols(code, opening)
            target, one, two, of = _sequence(vocabulary, rows, row, symbol)
            c = np.full(len(target), vocabulary.counts[-1])
            if len(code):
                at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
                c[np.arange(len(row)) + row] = np.where(codes[at] == code, counts[at], 0) if len(codes) else 0
            smoothed = np.log10(c + SMOOTH)
            chance = (near[one, target] + far[two, target] - norm[one, two]) / np.log(10)
            shared = (target >= len(vocabulary.codes)) & (target < vocabulary.end)
            chance = chance + np.where(shared, smoothed - spread[np.where(shared, target - len(vocabulary.codes), 0)], 0)
            base = smoothed - np.log10(n_train + SMOOTH * (n_words + 1))
            for k, x in enumerate((np.ones(len(of)), c > 0, base, chance)):
                made[k, first:first + rows] = np.bincount(of, x, rows)
        whole = pa.array(made[0].astype(np.int64)), pa.array(made[1].astype(np.int64))
        return pa.table([docs["id"], docs["learned"], *whole, pa.array(np.full(len(docs), n_train)), pa.array(made[2]), pa.array(made[3])],
                        names=["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def _own_words(group: pa.Table) -> pa.Table:
    codes = [np.unique(x[3]) for x in _spoken(group["text"].combine_chunks())]
    code = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes])).view(np.int64)
    return pa.table({"block": np.full(len(code), group["block"][0].as_py()), "code": code})


def score(docs: DataFrame, learned: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text, from a model of the rows where ``learned`` holds.

    Columns: ``id``, ``learned``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that the learned texts have), ``train_tokens``, ``base_score`` (single
    words by smoothed counts) and ``score`` (the neural model). Null texts count
    as empty and have the end only; without learned texts all words are unknown.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(learned).alias("learned"), F.coalesce(text, F.lit("")).alias("text"))
    counts = written(
        rows.where("learned").select("text").mapInArrow(_counted, "code long, opening long, n long")
        .groupBy("code", "opening").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts")
    n_train, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = vocabulary_of(counts)
    flat = train(rows.where("learned"), vocabulary)
    n_blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)))
    own = dealt.groupBy("block").applyInArrow(_own_words, "block long, code long")
    found = own.join(counts.where(F.col("opening") < OPENINGS).select("code", "n"), "code").select("block", "code", "n")
    kind = docs.schema[id].dataType.simpleString()
    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _scored(vocabulary, flat, n_train, n_words),
        f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    ).withColumnsRenamed({"id": id, "learned": learned})
