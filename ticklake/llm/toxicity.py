"""Toxic texts by compression: a window that a dictionary of toxic text shortens most is likely toxic.

Two zstandard dictionaries are trained on labelled texts. Both know ordinary
text; one also knows the words that toxic texts use significantly more often. The
difference of a window's two compressed lengths shows how much it owes to those
words. Thresholds on the differences are calibrated on texts kept from the
dictionaries. Repeated runs of words count once, so a text with many copies
doesn't pass for common speech.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.arrow_text import annotate

WINDOW = 8
DICTIONARY_BYTES = 1 << 16
#: Labelled texts of each class that a model is fitted on, chosen by a hash of the id.
PER_CLASS = 3000


def windows(text: str | None) -> list[bytes]:
    """The whole text, lower-cased, in pieces of ``WINDOW`` words; the last may be shorter."""
    spoken = (text or "").lower().split()
    return [f" {' '.join(spoken[i:i + WINDOW])} ".encode() for i in range(0, len(spoken), WINDOW)]


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)


@dataclass
class Model:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def features(self, text: str | None) -> np.ndarray:
        """How much the toxic dictionary saves: at most, in the three best windows, and in how many windows clearly."""
        plain, harsh = _compressor(self.ordinary), _compressor(self.toxic)
        saved = np.array([len(plain.compress(w)) - len(harsh.compress(w)) for w in windows(text)] or [0])
        best = np.sort(np.clip(saved, 0, 12))[::-1][:3]
        return np.array([1, best[0], best.sum() / 3, np.log1p((saved >= 2).sum()), np.log1p((saved >= 5).sum()), np.log1p(len(saved))])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def _fresh(texts: list[str]) -> list[list[str]]:
    """Each text's words without runs of three that an earlier text has."""
    seen: set[tuple[str, ...]] = set()
    out = []
    for text in texts:
        spoken = text.lower().split()
        runs = list(zip(spoken, spoken[1:], spoken[2:]))
        old = {j for i, run in enumerate(runs) if run in seen for j in (i, i + 1, i + 2)}
        seen.update(runs)
        out.append([w for i, w in enumerate(spoken) if i not in old])
    return out


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary; the pieces themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b" " * 8


def _pieces(text: list[str]) -> set[str]:
    """The text's words, and the first four letters of the longer ones, marked, since forms of a word share them."""
    plain = {w.strip(".,;:!?") for w in text}
    return {w for w in plain if len(w) > 3} | {w[:4] + "~" for w in plain if len(w) > 4}


def _told_apart(toxic: list[list[str]], ordinary: list[list[str]]) -> list[bytes]:
    """Pieces that significantly more toxic than ordinary texts use; the commonest come last, where they are cheapest to refer to."""
    harsh, plain = (Counter(p for text in texts for p in _pieces(text)) for texts in (toxic, ordinary))

    def telling(piece: str, n: int) -> bool:
        m = plain[piece]
        return (n - 2 * n**0.5) / max(len(toxic), 1) > 3 * (m + 2 * m**0.5 + 2) / max(len(ordinary), 1)

    return [p.rstrip("~").encode() for p, n in sorted(harsh.items(), key=lambda x: (x[1], x[0])) if telling(p, n)]


def fit(rows: list[tuple[str, int]], ridge: float = 1.0) -> Model:
    """A model of (text, label) rows. Every third text is kept from the dictionaries, for the calibration."""
    learned, held = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    toxic, ordinary = (_fresh([t for t, y in learned if y == label]) for label in (1, 0))
    known = _dictionary([p for words in ordinary for p in windows(" ".join(words))])
    model = Model(known, known + b" " + b" ".join(_told_apart(toxic, ordinary)) + b" ", np.zeros(6))
    if held:
        x, y = np.array([model.features(t) for t, _ in held], float), np.array([y for _, y in held], float)
        for _ in range(50):  # Newton's steps of a logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            slope = x.T @ (p - y) + ridge * model.weights
            model.weights = model.weights - np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(6), slope)
    return model


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = PER_CLASS) -> Model:
    """A model of the documents that ``labels`` marks 0 or 1; about ``per_class`` of each are used, chosen by a hash of the id.

    The choice is made before the texts are read, so only its few thousand ids travel to them.
    Rows without a text, an id or a label teach nothing; without any others, all texts get the score 0.5.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)").distinct()
    sizes = dict(known.groupBy("label").count().collect())
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    wanted = F.when(F.col("label") == 1, per_class / max(sizes.get(1, 0), 1)).otherwise(per_class / max(sizes.get(0, 0), 1))
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(known.where(share < wanted)), "id").select("text", "label", F.xxhash64("text").alias("order")).collect()
    return fit([(r.text, r.label) for r in sorted(rows, key=lambda r: (r.order, r.label))])


def rate(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: ``doc_id``) and ``score``, from 0 to 1, higher for texts likelier to be toxic.

    Null, empty and blank texts get the score of a text without any toxic window. An empty table gives no rows.
    """
    return annotate(docs, text, keep or ["doc_id"], [T.StructField("score", T.DoubleType())],
                    lambda column: [np.array([model.score(t) for t in column.to_pylist()], float)])
