"""Byte-level BPE: texts to token ids and back, by the ranks of a local vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ticklake.llm.arrow_text import annotate

#: How the published byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 1 << 16
#: One blank between two words: a split match ends before it and the next one starts with it.
_safe = re.compile(r"(?<=\S) (?=\S)")


def rank_file(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The bytes of a rank file, by default the one in the folder that TOKENIZER_DIR names.

    They travel with the tasks, so executors need no copy; a vocabulary has a fixed size (about a megabyte).
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoder(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=split, mergeable_ranks=table, special_tokens={})


def encode(text: str, ranks: bytes, part: int = PART) -> np.ndarray:
    """The text's token ids. Long texts are encoded in parts, cut only where no match of the pattern can cross."""
    own = encoder(ranks)
    ids, i = [], 0
    while True:
        cut = _safe.search(text, i + part) if len(text) - i > part else None
        ids.append(np.array(own.encode_ordinary(text[i:cut.start()] if cut else text[i:]), dtype="<u4"))
        if not cut:
            return np.concatenate(ids)
        i = cut.start()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: ``doc_id``) and ``token_ids``, the ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens (an empty value, not null). Every row gives one row, so an empty table gives none.
    """

    def ids(column: pa.Array) -> list[pa.Array]:
        return [pa.array([encode(t or "", ranks).tobytes() for t in column.to_pylist()], pa.binary())]

    return annotate(docs, text, keep or ["doc_id"], [T.StructField("token_ids", T.BinaryType())], ids)


def decode_ids(encoded: DataFrame, ranks: bytes, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) and ``decoded``, the bytes that ``token_ids`` stand for; null ids give none."""

    def raw(column: pa.Array) -> list[pa.Array]:
        own = encoder(ranks)
        return [pa.array([own.decode_bytes(np.frombuffer(x or b"", "<u4").tolist()) for x in column.to_pylist()], pa.binary())]

    return annotate(encoded, "token_ids", keep or encoded.columns, [T.StructField("decoded", T.BinaryType())], raw)
