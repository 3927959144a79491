"""Language of whole texts: sparse multinomial logistic regression on TF-IDF weights of character n-grams.

The weights of n-grams come from all training texts; the regression is fitted
on about ``PER_LANGUAGE`` texts of each language. It follows the regularised
leader (FTRL-proximal) with an elastic-net penalty, which leaves most weights
at exactly zero, and is calibrated by a temperature on texts it has not seen.

The regression always picks one of its languages. Whether a text is in any of
them shows in how many of its runs of four letters no training text holds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.arrow_text import annotate, give_back, shingle_codes, slices

SIZE = 1 << 15
PER_LANGUAGE = 500
UNKNOWN = "und"
#: So many unknown runs of four letters do not count, so that a few rare names do not decide on a short text.
GRANTED = 10
#: A text with a smaller share of unknown runs than this is in the known languages in any case.
FREE = 0.1
_letter = regex.compile(r"\p{L}")
_apart = regex.compile(r"[^\p{L}\p{M}]+")
_factor = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of one to three characters of the whole text, lower-cased: places and counts."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    counts, code = np.zeros(SIZE, np.int64), np.zeros(len(points), np.uint32)
    for n in range(min(3, len(points))):
        code = code[:len(points) - n] * _factor[0] + (points[n:] + np.uint32(1)) * _factor[1]
        counts += np.bincount((code ^ (code >> np.uint32(15))) * _factor[2] >> np.uint32(17), minlength=SIZE)
    at = np.flatnonzero(counts)
    return at, counts[at]


def fours(text: str) -> np.ndarray:
    """Distinct codes of all runs of four characters of the lower-cased words with single blanks around them."""
    points = np.frombuffer(_apart.sub(" ", f" {text.lower()} ").encode("utf-32-le", "replace"), np.uint32)
    return np.unique(shingle_codes(points.astype(np.uint64), 4))


@dataclass
class Vocabulary:
    """Runs of four letters that texts of known languages hold, as bits, and the largest share a text of each language may have besides."""

    bits: np.ndarray
    most: dict[str, float] = field(default_factory=dict)

    def unknown(self, text: str) -> float:
        """The share of the text's runs that are not known."""
        at = fours(text) & np.uint64(8 * len(self.bits) - 1)
        known = np.count_nonzero(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & np.uint8(1))
        return max(len(at) - known - GRANTED, 0) / max(len(at), 1)


def vocabulary(used: list[tuple[str, str]], held: list[tuple[str, str]]) -> Vocabulary:
    """The vocabulary of the texts ``used``.

    A text of a language may have twice the unknown share of any text ``held`` of
    it, and ``FREE`` at least; a language without such texts has no limit.
    """
    codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *(fours(text) for text, _ in used)]))
    size = 1 << max(16, (32 * len(codes)).bit_length())  # at most one bit in 32 is set
    bits = np.zeros(size // 8, np.uint8)
    at = codes & np.uint64(size - 1)
    np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    made = Vocabulary(bits)
    for text, language in held:
        made.most[language] = max(made.most.get(language, FREE), 2 * made.unknown(text))
    return made


@dataclass
class Model:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    vocabulary: Vocabulary | None = None

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        at, counts = ngrams(text)
        x = (1 + np.log(counts)) * self.rarity[at]
        return at, x / max(np.linalg.norm(x), 1e-12)

    def chances(self, at: np.ndarray, x: np.ndarray) -> np.ndarray:
        logits = x @ self.weights[at] / self.temperature
        p = np.exp(logits - logits.max())
        return p / p.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not _letter.search(text):
            return UNKNOWN, 0.0
        p = self.chances(*self.features(text))
        return self.languages[int(p.argmax())], float(p.max())

    def knows(self, text: str | None) -> bool:
        """Whether the text is in the learned languages, one or several of them."""
        language, _ = self.predict(text)
        return language != UNKNOWN and self.vocabulary.unknown(text) <= self.vocabulary.most.get(language, 1.0)


def fit(rarity: np.ndarray, rows: list[tuple[str, str]], epochs: int = 5, rate: float = 1.0,
        lasso: float = 1e-4, ridge: float = 1e-3, seed: int = 0) -> Model:
    """A model of (text, language) rows; every fifth row is kept for the temperature and the limits of the vocabulary."""
    languages = sorted({language for _, language in rows})
    held, used = [rows[i] for i in range(0, len(rows), 5)], [r for i, r in enumerate(rows) if i % 5]
    seen_texts = {text for text, _ in used}
    model = Model(languages, rarity, np.zeros((SIZE, len(languages))), vocabulary=vocabulary(used, [r for r in held if r[0] not in seen_texts]))
    if len(languages) < 2:
        return model
    order = np.random.default_rng(seed)
    seen = [(*model.features(t), languages.index(y)) for t, y in used]
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for i in order.permutation(len(seen)):
            at, x, y = seen[i]
            own, root = z[at], np.sqrt(n[at])
            weights = np.where(np.abs(own) > lasso, (np.sign(own) * lasso - own) / ((1 + root) / rate + ridge), 0)
            p = x @ weights
            p = np.exp(p - p.max())
            p /= p.sum()
            p[y] -= 1
            slope = x[:, None] * p
            n[at] += slope**2
            z[at] += slope - (np.sqrt(n[at]) - root) / rate * weights
    model.weights = np.where(np.abs(z) > lasso, (np.sign(z) * lasso - z) / ((1 + np.sqrt(n)) / rate + ridge), 0)
    if held:
        cases = [(*model.features(t), languages.index(y)) for t, y in held]

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -sum(np.log(max(model.chances(at, x)[y], 1e-12)) for at, x, y in cases)

        model.temperature = min(np.geomspace(0.25, 4, 17), key=loss)
    return model


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram occurs, over all of ``docs``, and the number of texts."""

    def count(batches):
        total, rows = np.zeros(SIZE, np.int64), 0
        for part in (part for batch in batches for part in slices(batch)):
            for own in part.column(0).to_pylist():
                total[ngrams(own or "")[0]] += 1
                rows += 1
        give_back()
        yield pa.RecordBatch.from_arrays([pa.array([*range(SIZE), -1]), pa.array([*total, rows])], names=["place", "n"])

    counts = docs.select(text).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect()  # SIZE rows
    by = dict(counts)
    return np.array([by.get(i, 0) for i in range(SIZE)]), by.get(-1, 0)


def train(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = PER_LANGUAGE) -> Model:
    """A model of the labelled rows of ``docs``: rows whose text and language are not null.

    N-gram weights count all of them. The regression sees about ``per_language``
    different texts of each language, chosen by a hash of the text; copies count once.
    """
    known = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    frequency, rows = document_frequencies(known, "text")
    rarity = 1 + np.log((1 + rows) / (1 + frequency))
    sizes = known.groupBy("language").agg(F.count_distinct(F.xxhash64("text"))).collect()  # a row for each language, as the model has
    if not sizes:
        return fit(rarity, [])
    wanted = F.create_map(*[F.lit(x) for language, n in sizes for x in (language, per_language / n)])[F.col("language")]
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < wanted).distinct().collect()
    return fit(rarity, sorted(tuple(r) for r in sample))


def detect(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: ``doc_id``), ``lang_pred`` and ``score``, the calibrated chance of that language.

    A text that is null or has no letter is ``und`` with score 0, as is every text of a model without languages.
    An empty table gives no rows.
    """

    def predict(column: pa.Array) -> list:
        made = [model.predict(t) for t in column.to_pylist()]
        return [pa.array([x[0] for x in made], pa.string()), pa.array([x[1] for x in made], pa.float64())]

    return annotate(docs, text, keep or ["doc_id"], [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], predict)


def in_known_language(docs: DataFrame, model: Model, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``known``, whether the text is in the languages of ``model``."""
    return annotate(docs, text, keep, [T.StructField("known", T.BooleanType())],
                    lambda column: [pa.array([model.knows(t) for t in column.to_pylist()], pa.bool_())])
