"""Licence scans of source trees.

The comments at the start of each file, and licence files as a whole, are compared to whole licence texts and standard
headers as sparse TF-IDF vectors, and each of their lines to one-line notices. What stands further down in a file is not
looked at: prose may name a licence without being under it. A file's own licence is that of the
largest cosine; a line that names an SPDX identifier counts as certain. Files without a licence inherit from the nearest
directory above them that has a licence file, found by joining the directories on their paths.

Everything is DataFrame functions. A line can only come near a notice if it shares one of the notice's telling terms:
terms left out of those weigh so little that together they cannot reach the threshold. So only few lines are scored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.llm.text import stored

#: Common notices by SPDX identifier, as they stand in file headers and at the top of licence files.
NOTICES: dict[str, Sequence[str]] = {
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International Public License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "MIT License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
}
#: Whole licences (``<identifier>.txt``) and standard file headers (``<identifier>.header.txt``).
TEXTS = Path(__file__).parent / "license_texts"
#: Cosine from which a passage is a notice.
THRESHOLD = 0.7
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"

#: Comments at the start of a file, in the signs of common languages.
_HEADER = (r"^\x{FEFF}?(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\(\*(?s:.*?)\*\)|\{-(?s:.*?)-\}|\"{3}(?s:.*?)\"{3}|'{3}(?s:.*?)'{3}"
           r"|(?://|#|--|;|%|!|\"|'|\.\\\"|(?i:rem|dnl)\s)[^\n]*+))*+")
#: A line without words ends a paragraph.
_PARAGRAPH = r"\n[^\p{L}\p{N}\n]*+(?=\n)"
_SPDX = r"SPDX-License-Identifier:[ \t]*([\w(][\w.+()-]*(?: +(?:AND|OR|WITH) +[\w.+()-]+)*)"

_BREAK = r"[^\p{L}\p{N}.-]+|[.-]+(?![\p{L}\p{N}])"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _BREAK), "")


def _idf(n: int) -> Column:
    """What a term weighs that ``held`` of ``n`` files hold."""
    return F.log((n + 1) / (F.coalesce("held", F.lit(0)) + 1)) + 1


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _speaks(path: Column) -> Column:
    """Whether a file speaks for its directory."""
    return F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENCE_FILE)


def document_frequencies(files: DataFrame) -> DataFrame:
    """``term, held``: the number of files that hold each term."""
    terms = files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    return stored(terms.groupBy("term").agg(F.count("*").alias("held")), "term_frequencies")


def templates(notices: Mapping[str, Sequence[str]]) -> list[tuple[str, str, bool]]:
    """``license, text, long`` of the notices, the licence texts, and the standard headers and their first paragraphs."""
    found = [(license, text, False) for license, many in notices.items() for text in many]
    for path in sorted(TEXTS.glob("*.txt")):
        license, text = path.name.removesuffix(".txt").removesuffix(".header"), path.read_text(encoding="utf-8")
        found.append((license, text, True))
        if path.name.endswith(".header.txt") and "\n\n" in text:
            found.append((license, text.split("\n\n")[0], True))
    return found


def template_vectors(frequencies: DataFrame, n: int, texts: Sequence[tuple[str, str, bool]]) -> tuple[list[tuple], dict[str, float]]:
    """Unit vectors of the templates as rows ``notice, license, long, term, weight``, and the terms' IDF in ``n`` files."""
    spark = frequencies.sparkSession
    split = spark.createDataFrame([(i, *text) for i, text in enumerate(texts)], "notice int, license string, text string, long boolean").withColumn("terms", _terms(F.col("text"))).collect()
    vocabulary = spark.createDataFrame([(term,) for term in sorted({term for row in split for term in row["terms"]})], "term string")
    idf = {row["term"]: row["idf"] for row in vocabulary.join(frequencies, "term", "left").select("term", _idf(n).alias("idf")).collect()}
    rows = []
    for row in split:
        weights = {term: (1 + math.log(tf)) * idf[term] for term, tf in Counter(row["terms"]).items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        rows += [(row["notice"], row["license"], row["long"], term, w / norm) for term, w in weights.items()]
    return rows, idf


def telling_terms(rows: Sequence, idf: Mapping[str, float], threshold: float) -> set[str]:
    """Terms of which a line must have one to reach the threshold with any one-line notice: the rarest that will do."""
    by_notice = defaultdict(list)
    for notice, _, long, term, weight in rows:
        if not long:
            by_notice[notice].append((idf[term], term, weight))
    found = set()
    for terms in by_notice.values():
        left_out = 0.0
        for _, term, weight in sorted(terms):
            if left_out + weight * weight < threshold * threshold:
                left_out += weight * weight
            else:
                found.add(term)
    return found


def passages(files: DataFrame, telling: Column) -> DataFrame:
    """``path, passage, whole, terms`` of files with their ``notices``: lines with a telling term, and the whole passages.

    Whole passages are the comments at the start of a file, each of their paragraphs, and the text of a licence file.
    """
    lines = files.select("path", F.explode(F.array_distinct(F.split("notices", "\n"))).alias("text"), F.lit(False).alias("whole"))
    lines = lines.withColumn("terms", _terms(F.col("text"))).where(F.arrays_overlap("terms", telling))
    header = F.regexp_extract("text", _HEADER, 0)
    speaks = _speaks(F.col("path"))
    whole = F.array_compact(F.concat(F.array(header, F.when(speaks, F.col("text"))), F.split(header, _PARAGRAPH)))
    whole = files.select("path", F.explode(F.array_distinct(whole)).alias("text"), F.lit(True).alias("whole")).where("text != ''")
    return lines.union(whole.withColumn("terms", _terms(F.col("text")))).select("path", F.xxhash64("text", "whole").alias("passage"), "whole", "terms")


def scan(files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per file: ``path, license, similarity, source``.

    ``files`` has ``path`` (parts separated by ``/``) and ``text``. ``source`` is the path of the file that the licence
    comes from: the file itself, or the licence file of the nearest directory above it; it is NULL without a licence.
    ``similarity`` is the cosine of the passage that decided, and 1 for an SPDX identifier. Such an expression is given as
    it stands, but for ``-only``, ``-or-later`` and ``+``. Of equal cosines the first identifier wins, and of several
    licence files in a directory the one with the largest cosine.

    Files with a NULL or empty text have no notice of their own but inherit. Files with a NULL path have no directory.
    Repeated rows are answered each.
    """
    n, frequencies = files.count(), document_frequencies(files)
    rows, idf = template_vectors(frequencies, n, templates(notices))
    vectors = files.sparkSession.createDataFrame(rows, "notice int, license string, long boolean, term string, weight double")
    telling = F.array(*map(F.lit, sorted(telling_terms(rows, idf, threshold))))

    notices_of = F.when(_speaks(F.col("path")), F.col("text")).otherwise(F.regexp_extract("text", _HEADER, 0))
    noted = files.select("path", "text", notices_of.alias("notices"))
    near = passages(noted, telling).select("path", "passage", "whole", F.explode("terms").alias("term"))
    near = near.groupBy("path", "passage", "whole", "term").agg((1 + F.log(F.count("*"))).alias("tf"))
    near = near.join(frequencies, "term", "left").select("path", "passage", "whole", "term", (F.col("tf") * _idf(n)).alias("value"))
    near = stored(near, "license_passages")
    norms = near.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    dots = near.join(F.broadcast(vectors), "term").where("whole or not long").groupBy("path", "passage", "notice", "license").agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
    scored = dots.join(norms, ["path", "passage"]).withColumn("similarity", F.round(F.col("dot") / F.col("norm"), 6)).where(F.col("similarity") >= threshold)
    named = noted.where(F.col("notices").contains("SPDX-License-Identifier:")).select("path", F.regexp_extract("notices", _SPDX, 1).alias("license")).where("license != ''")
    named = named.select("path", F.regexp_replace("license", r"-only\b|-or-later\b|\+", "").alias("license"), F.lit(1.0).alias("similarity"))
    scored = scored.select("path", "license", "similarity").union(named)
    best = F.min(F.struct((-F.col("similarity")).alias("order"), "license"))
    own = stored(scored.groupBy("path").agg(best.alias("best")).select("path", F.col("best.license").alias("license"), (-F.col("best.order")).alias("similarity")), "licenses")

    speaking = own.where(_speaks(F.col("path"))).withColumn("above", _directory(F.col("path")))
    speaking = speaking.groupBy("above").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license", "path")).alias("given"))
    directories = files.where("path is not null").select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    given = directories.select("directory", F.explode(F.array_distinct(ancestors)).alias("above")).join(speaking, "above")
    given = given.groupBy("directory").agg(F.max_by("given", F.length("above")).alias("given"))

    found = files.select("path").withColumn("directory", _directory(F.col("path"))).join(own, "path", "left").join(given, "directory", "left")
    itself = F.col("license").isNotNull()
    return found.select(
        "path", F.coalesce("license", "given.license").alias("license"), F.coalesce("similarity", -F.col("given.order")).alias("similarity"),
        F.when(itself, F.col("path")).otherwise(F.col("given.path")).alias("source"))
