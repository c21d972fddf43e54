"""Quality rules: figures of each text, and lines that too many documents of a host share.

The rule across documents hashes every normalised line and counts, for each host, the distinct texts that hold it.
Lines above the limit are page furniture: menus, notices, advertisements. A document of which too little is left
without them is depleted and goes. Copies of one text count once, so that copying a page doesn't condemn its lines.

Everything is DataFrame functions. Texts are read once; from then on lines are hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.llm.text import read_documents, row_key, stored, words

MIN_WORDS = 50
#: Percent of a text's words that repeated three-word windows may cover.
MAX_REPEATED = 50
#: A line is furniture if at least so many texts of a host hold it, and over this part of the host's texts.
LINE_TEXTS = 10
LINE_SHARE = 0.05
#: Part of a text's characters that must be left without furniture.
MIN_LEFT = 0.3

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def text_figures(docs: DataFrame) -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the column ``body`` and drops helpers."""
    lines = F.filter(F.split("body", "\n"), lambda line: F.translate(line, _SPACE, "") != "")
    docs = docs.withColumn("words", words(F.col("body"))).withColumn("full_lines", lines)
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.translate("body", _SPACE, "")).cast("long"),
        "n_symbols": (F.length("body") - F.length(F.translate("body", _SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"),
        "windows": F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))),
    })
    # Most texts repeat few windows or none; only those that do are sorted with their places.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    docs = docs.withColumn("placed", F.when(again, placed))
    same = lambda x, i: F.coalesce(x["window"] == F.get("placed", i - 1)["window"], F.lit(False)) | F.coalesce(x["window"] == F.get("placed", i + 1)["window"], F.lit(False))
    docs = docs.withColumn("repeats", F.sort_array(F.transform(F.filter("placed", same), lambda x: x["at"])))
    covered = F.transform("repeats", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - at, F.lit(3))))
    docs = docs.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x), F.lit(0)).cast("long"))
    return docs.drop("words", "full_lines", "windows", "placed", "repeats")


def _plain(text: Column) -> Column:
    """Lower case, with the white space between words collapsed."""
    return F.regexp_replace(F.lower(text), "[ \\t\\x0B\\f\\r]+", " ")


def _line_hashes() -> Column:
    """The distinct lines of a text, each as the hash of its plain form and the length of that."""
    full = F.filter(F.transform(F.split(_plain(F.col("body")), "\n"), lambda line: F.trim(line)), lambda line: line != "")
    return F.array_distinct(F.transform(full, lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars"))))


def judge(docs: DataFrame, host: str = "source", line_texts: int = LINE_TEXTS, line_share: float = LINE_SHARE, min_left: float = MIN_LEFT) -> DataFrame:
    """One row per document: ``doc_id, row``, its figures, ``left_share, base_failed, kept``.

    A text fails the base rules if it has under 50 words, or if three-word windows that stand in it twice or more
    cover over half of them. ``left_share`` is the part of its characters, each distinct line counted once, that is
    left without lines shared by too many texts of the host; below ``min_left`` the document is depleted.

    NULL texts count as empty and fail; documents with a NULL host are a host of their own. Repeated rows are judged
    alike, each returned. ``row`` is ``xxhash64(doc_id, text)``, to join verdicts to rows where ids repeat;
    ``shared_lines`` are hashes of the lines to remove, or NULL.
    """
    read = docs.select("doc_id", row_key().alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("body"))
    read = read.withColumns({"lines": _line_hashes(), "copy": F.xxhash64("body")})
    figures = stored(text_figures(read).drop("body"), "text_figures")

    lines = figures.select("row", "host", "copy", F.inline("lines"))
    texts = figures.groupBy("host").agg(F.count_distinct("copy").alias("texts"))
    shared = lines.groupBy("host", "line").agg(F.count_distinct("copy").alias("holders")).where(F.col("holders") >= line_texts)
    shared = shared.join(texts, "host").where(F.col("holders") > line_share * F.col("texts")).select("host", "line")
    removed = lines.join(shared, ["host", "line"]).groupBy("row").agg(F.collect_set(F.struct("line", "chars")).alias("removed"))

    chars = lambda column: F.aggregate(column, F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    left = 1 - F.coalesce(F.try_divide(chars("removed"), chars("lines")), F.lit(0.0))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return figures.join(removed, "row", "left").withColumns({"left_share": left, "base_failed": base_failed}).select(
        "doc_id", "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("left_share") >= min_left)).alias("kept"), "left_share", F.col("removed.line").alias("shared_lines"))


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, without the lines that too many texts of their host share.

    The columns are those of ``docs``; ``n_chars`` follows the text where it is a column. Repeated rows stay repeated.
    """
    verdicts = judge(docs).where("kept").select(F.col("row").alias("_row"), F.col("shared_lines").alias("_shared")).dropDuplicates(["_row"])
    rows = docs.withColumn("_row", row_key()).join(verdicts, "_row")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_shared", F.xxhash64(F.trim(_plain(line))))), "\n")
    rows = rows.withColumn("text", F.when(F.size("_shared") > 0, left).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(*docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of each document and whether it passes the quality rules."""
    return judge(read_documents(spark, data_dir)).drop("row", "shared_lines")
