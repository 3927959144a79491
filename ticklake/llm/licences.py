"""Known licences in documents, found by the digest of their canonical wording."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.arrow_text import blocks

#: Permission paragraphs and the usual one-line notices, by SPDX identifier.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This work is licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
]

#: Wordings that are as common as those of the full texts in ``licence_texts``, as (pattern, replacement).
ALSO = [(r"(?m)^\s*\d\. (?=Redistributions |Neither the name )", "* "), (r"COPYRIGHT\s+HOLDER OR CONTRIB", "COPYRIGHT OWNER OR CONTRIB"),
        (r"and(?:/or)? distribute this", "and/or distribute this"), (r"and/or distribute this", "and distribute this"),
        (r"\AMIT License", "The MIT License (MIT)")]

#: Spellings that mean the same in a licence, as (pattern, replacement) on lower-cased text.
SAME = [("licence", "license"), ("sub-licens", "sublicens"), ("and/or", "and or"), ("&", " and "), ("non-commercial", "noncommercial"),
        (r"\bv(?:ersion|er)?[. ]*(?=\d)", "version ")]


#: A line that only says who holds the rights. Licences wrapped at any width have lines that open with other uses of these words.
NOTICE = (r"(?m)^\W*(?:copyright\b(?!\W+(?:also|and|are|disclaimer|doctrines|holders?|if|interest|law|licen[sc]e|like|line|notices?|of|on|or|owner|ownership"
          r"|patent|permission|resulting|statement|the (?:software|library)|those|treaty)\b|\W*$)"
          r"|\(c\)(?!\s+(?:under patent|you must|the licenses|representations)\b|\s*$)|©|all rights reserved\W*$)[^\n]*$")


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, one spelling, and only letters and digits with single blanks between them."""
    text = F.regexp_replace(F.lower(text), NOTICE, " ")
    for pattern, plain in SAME:
        text = F.regexp_replace(text, pattern, plain)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def full_texts() -> list[tuple[str, str]]:
    """(identifier, text) of the standard licences: whole, without title, without appendix, and the terms alone."""
    found = []
    for file in files("ticklake.llm").joinpath("licence_texts").iterdir():
        forms = {file.read_text("utf-8").strip()}
        for pattern, other in ALSO:
            forms |= {re.sub(pattern, other, form) for form in forms}
        for form in forms:
            parts = [form, form.split("\n\n", 1)[1]]
            terms = re.search(r"(?ms)^ *TERMS AND CONDITIONS.*?(?=^ *END OF TERMS AND CONDITIONS)", form)
            if terms:
                parts += [terms[0], form[:terms.end()], form[:terms.end()] + "END OF TERMS AND CONDITIONS"]
            found += [(file.name.removesuffix(".txt"), part) for part in parts]
    return sorted(found)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence``, ``digest``, ``opening`` and ``size`` (bytes) of (identifier, text) pairs; default: ``KNOWN`` and the full texts."""
    told = spark.createDataFrame(KNOWN + full_texts() if texts is None else texts, "licence string, text string").select(
        "licence", canonical(F.col("text")).alias("told")).where("told != ''")
    return told.select("licence", F.sha2("told", 256).alias("digest"), F.substring(F.encode("told", "UTF-8"), 1, 8).alias("opening"),
                       F.octet_length("told").alias("size")).distinct()


def _runs(known: list[tuple[bytes, int]]) -> Callable:
    """Digests of all runs of lines that open like a known licence and are as long."""
    width = min((len(opening) for opening, _ in known), default=8)
    mask = np.uint64((1 << 8 * width) - 1)
    sizes: dict[int, set[int]] = {}
    for opening, size in known:
        sizes.setdefault(int.from_bytes(opening[:width], "little"), set()).add(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), lower=False):
                filled = block.offsets[:-1] < block.offsets[1:]
                breaks = np.flatnonzero(block.data == 10)
                start = np.sort(np.concatenate([block.offsets[:-1][filled], breaks + 1]))
                end = np.sort(np.concatenate([block.offsets[1:][filled], breaks]))
                row = np.searchsorted(block.offsets, start, side="right") - 1
                data = np.concatenate([np.where(block.data == 10, np.uint8(32), block.data), np.zeros(8, np.uint8)])
                head = np.ndarray(len(block.data) + 1, "<u8", data, strides=(1,))[start] & mask
                found = []
                for opening, lengths in sizes.items():
                    at = np.flatnonzero(head == np.uint64(opening))
                    for size in lengths if len(at) else ():
                        last = np.minimum(np.searchsorted(end, start[at] + size), len(end) - 1)
                        found += [(i, size) for i in at[(end[last] == start[at] + size) & (row[last] == row[at])]]
                if found:
                    line, size = np.array(found).T
                    first, of = start[line], row[line]
                    whole = (first == block.offsets[of]) & (first + size == block.offsets[of + 1])
                    digests = [hashlib.sha256(data[a:a + n]).hexdigest() for a, n in zip(first, size)]
                    rows = pa.array(of + block.first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first - block.offsets[of]), pa.array(size),
                         pa.array(whole), pa.array(digests)], names=["id", "row", "start", "size", "whole", "digest"])

    return run


def licensed(docs: DataFrame, known: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold a known licence: ``id``, sorted ``licences``, and ``whole_text``, whether one is all they say.

    Every run of lines as long as a known licence is looked up by the digest of
    its canonical wording, so a licence is found between other text and however
    its lines are wrapped. Of those that open on one line the longest counts.
    Null, empty and other texts give no row; rows with one id give one row together.
    An empty table gives no rows.
    """
    lines = F.filter(F.transform(F.split(text, "\n"), canonical), lambda line: line != "")
    told = docs.where(F.col(text).isNotNull()).select(
        F.col(id).alias("id"), F.monotonically_increasing_id().alias("row"), F.array_join(lines, "\n").alias("told"))
    sizes = [(bytes(r.opening), r.size) for r in known.select("opening", "size").distinct().collect()]  # a row for each known text
    fields = [T.StructField(n, t) for n, t in (("row", T.LongType()), ("start", T.LongType()), ("size", T.LongType()),
                                               ("whole", T.BooleanType()), ("digest", T.StringType()))]
    runs = told.mapInArrow(_runs(sizes), T.StructType([told.schema["id"], *fields]))
    names = known.groupBy("digest").agg(F.collect_set("licence").alias("names"))
    found = runs.join(F.broadcast(names), "digest").groupBy("id", "row", "start").agg(F.max_by(F.struct("names", "whole"), "size").alias("longest"))
    return found.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("longest.names")))).alias("licences"),
                                   F.max("longest.whole").alias("whole_text")).withColumnRenamed("id", id)
