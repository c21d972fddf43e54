"""Language identification of web pages from several kinds of evidence.

The text speaks through a naive Bayes model of byte trigrams. Pages also declare a language in their markup, and their
address often hints at one; how far either can be trusted is estimated from the corpus itself, by counting values against
what the texts say. The prior is the mix of languages on the page's host, smoothed towards that of its domain, and that
towards the whole corpus, without the page's own vote. Bayes' rule multiplies them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.llm.text import read_documents, stored
from sellerflow.session import ship_package

#: Distinct labelled texts of each language that the text model is fitted on, about; all, if there are fewer.
FITTED_TEXTS = 500
#: Pages that a prior counts for in the one below it.
PRIOR_PAGES = 5.0
#: Trigrams overlap, so each counts for a part of independent evidence.
TRIGRAM_WEIGHT = 0.1
_CELLS = 1 << 16


def _cells(text: bytes) -> np.ndarray:
    """A table cell for each three neighbouring bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    return (data[:-2] * 31321 + data[1:-1] * 877 + data[2:] * 13) % _CELLS if len(data) > 2 else np.zeros(0, np.uint32)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each trigram cell occurs in the texts of each language."""
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts[lang] = counts.get(lang, 0) + np.bincount(_cells(text.as_py()), minlength=_CELLS)
        for lang, found in counts.items():
            cells = np.flatnonzero(found)
            yield pa.record_batch([pa.array([lang] * len(cells), pa.string()), pa.array(cells, pa.int32()), pa.array(found[cells], pa.int64())], names=["lang", "cell", "n"])


def fit_text_model(labelled: DataFrame, texts: int = FITTED_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages, and the logarithm of each trigram cell's frequency in them, from ``text`` and ``lang``.

    Fitted on whole texts: of each language about ``texts`` distinct ones, those with the smallest hashes. Each task picks
    and counts its own, so the driver sees only a count for each language and cell.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    known = rows.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("distinct"))
    # The part of the range of hashes that holds as many texts as wanted.
    below = known.select("lang", (F.least(F.lit(1.0), F.lit(1.0 * texts) / F.col("distinct")) * float(1 << 63)).alias("below"))
    picked = rows.join(F.broadcast(below), "lang").where(F.col("hash").bitwiseAND(F.lit((1 << 63) - 1)).cast("double") <= F.col("below"))
    picked = picked.groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", F.lower("text").cast("binary"))
    counts: dict[str, np.ndarray] = {}
    for row in picked.mapInArrow(_counted, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toLocalIterator():
        counts.setdefault(row["lang"], np.ones(_CELLS))[row["cell"]] += row["n"]
    names = sorted(counts)
    return names, np.array([np.log(counts[x] / counts[x].sum()) for x in names], np.float32).reshape(len(names), _CELLS)


def visible_text(html: Column) -> Column:
    """What a reader sees of a page, in lower case."""
    bare = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w{1,8};", " ")
    return F.lower(F.regexp_replace(bare, r"\s+", " "))


def _likelihoods(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(TRIGRAM_WEIGHT * table[:, _cells(text)].sum(axis=1, dtype=np.float64)).tolist() for text in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.list_(pa.float64()))], names=[*batch.schema.names[:-1], "heard"])

    return run


def _posterior(scores: Column) -> Column:
    """Probabilities from logarithms that lack a common constant."""
    top = F.array_max(scores)
    weights = F.transform(scores, lambda x: F.exp(x - top))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _votes(pages: DataFrame, by: list[str], n: int) -> DataFrame:
    """Summed posteriors of the texts by the given columns: partial sums come before the shuffle."""
    return pages.groupBy(*by).agg(F.array(*(F.sum(F.get("said", F.lit(i))) for i in range(n))).alias("votes"))


def _smoothed(votes: Column, prior: Column) -> Column:
    total = F.aggregate(votes, F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.arrays_zip(votes.alias("v"), prior.alias("p")), lambda x: (F.greatest(x["v"], F.lit(0.0)) + PRIOR_PAGES * x["p"]) / (total + PRIOR_PAGES))


def identify(pages: DataFrame, labelled: DataFrame, fitted: int = FITTED_TEXTS) -> DataFrame:
    """One row per page: ``page_id, lang, confidence, text_lang, declared, hinted``.

    ``pages`` has ``page_id, url, html``; ``labelled`` has ``text, lang`` and its languages are those told apart. A page
    without text follows its declaration, address and host. Missing or NULL evidence counts as a value of its own.
    Repeated rows are answered each. Pages are read whole, however long. Of languages that are equally likely the first by
    name wins. Without labelled texts ``lang`` is NULL. There must be few enough languages for a table of them in each task.
    """
    ship_package(pages.sparkSession)
    names, table = fit_text_model(labelled, fitted)
    n = len(names)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/:?#]+)", 1))
    read = pages.select(
        "page_id", host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-zA-Z]{2,3})\b", 1)).alias("declared"),
        # The language folder of the path, or else the country or kind of the host's name.
        F.lower(F.coalesce(F.nullif(F.regexp_extract("url", r"^\w+://[^/]+/([a-zA-Z]{2})(?:[/?#]|$)", 1), F.lit("")), F.nullif(F.regexp_extract(host, r"\.([a-z]{2,10})$", 1), F.lit("")), F.lit(""))).alias("hinted"),
        visible_text(F.col("html")).cast("binary").alias("body"),
    )
    if not n:
        return read.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("confidence"), F.lit(None).cast("string").alias("text_lang"), "declared", "hinted")
    heard = read.mapInArrow(_likelihoods(table), "page_id long, host string, domain string, declared string, hinted string, heard array<double>")
    heard = stored(heard.withColumn("said", _posterior(F.col("heard"))), "page_languages")

    total = _votes(heard, [], n).first()["votes"]
    whole = [((x or 0.0) + 1) / (sum(y or 0.0 for y in total) + n) for x in total]
    corpus = F.array(*map(F.lit, whole))
    domains = _votes(heard, ["domain"], n).select("domain", _smoothed(F.col("votes"), corpus).alias("domain_prior"))
    hosts = _votes(heard, ["host", "domain"], n).join(domains, "domain").drop("domain")
    pages = heard.join(hosts, "host")
    for kind in ("declared", "hinted"):
        # How often a value goes with each language, over how often it occurs at all.
        votes = _votes(heard, [kind], n).select(kind, _smoothed(F.col("votes"), corpus).alias(f"{kind}_says"))
        pages = pages.join(votes, kind)
    own = F.transform(F.arrays_zip(F.col("votes").alias("v"), F.col("said").alias("s")), lambda x: x["v"] - x["s"])
    pages = pages.withColumn("prior", _smoothed(own, F.col("domain_prior")))
    scores = F.array(*(F.get("heard", F.lit(i)) + F.log(F.get("prior", F.lit(i))) + sum(F.log(F.get(f"{kind}_says", F.lit(i)) / whole[i]) for kind in ("declared", "hinted")) for i in range(n)))
    pages = pages.withColumn("posterior", _posterior(scores))
    best = lambda column: F.get(F.array(*map(F.lit, names)), (F.array_position(column, F.array_max(column)) - 1).cast("int"))
    return pages.select("page_id", best(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("confidence"), best(F.col("said")).alias("text_lang"), "declared", "hinted")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each web page."""
    return identify(spark.read.parquet(f"{data_dir}/pages.parquet"), read_documents(spark, data_dir).select("text", "lang"))
