"""Quotation linking: conversations from messages that quote what they answer.

A message says what it replies to only by quoting it. Each text is parsed into its own words and the passages quoted at
each level (``>``, ``> >`` and so on). The normalised passages are hashed, whole and by paragraph, and joined to the
messages whose own words have the same hashes. That gives each reply its parent, the parents connect messages to
conversations, and quotes can go.

Everything is DataFrame functions. Messages with the same words are found by their hash's first message, so a greeting
that thousands of conversations open with makes no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.ordering import position_within
from sellerflow.llm.text import WORD_BREAK, stored

#: Possessive, so that a line of any number of marks is read without backtracking.
_MARKS = r"^(?:[ \t]?>)++"
#: The line that mail programs put above a quote.
_ATTRIBUTION = r"^(On|Le|Am|El) .{1,200}:\s*$"
#: Stands between paragraphs while they are told apart.
_BORDER = "\x1e"


def _parsed(text: Column) -> Column:
    """Each line with its quote level and without its marks."""
    line = lambda whole: F.struct(F.length(F.regexp_replace(F.regexp_extract(whole, _MARKS, 0), "[^>]", "")).alias("level"), F.regexp_replace(whole, _MARKS + " ?", "").alias("words"))
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), line)


def _without_attributions(lines: str) -> Column:
    """The lines but for those that announce a quote: right below, or after one blank line, it goes on one level deeper."""
    following = F.arrays_zip(F.col(lines).alias("line"), F.slice(lines, 2, F.size(lines)).alias("next"), F.slice(lines, 3, F.size(lines)).alias("after"))
    deeper = lambda x, name: F.coalesce(x[name]["level"] == x["line"]["level"] + 1, F.lit(False))
    blank = lambda x: F.coalesce(F.trim(x["next"]["words"]) == "", F.lit(False))
    announces = lambda x: x["line"]["words"].rlike(_ATTRIBUTION) & (deeper(x, "next") | (blank(x) & deeper(x, "after")))
    return F.transform(F.filter(following, lambda x: x["line"].isNotNull() & ~announces(x)), lambda x: x["line"])


def _at(level: Column | int) -> Column:
    """The lines of one level, joined."""
    return F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["words"]), "\n")


def _paragraphs(lines: str) -> Column:
    """``level, hash`` of each paragraph: neighbouring lines of one level without a blank line between them."""
    before = F.concat(F.array(F.lit(None).cast("struct<level:int,words:string>")), F.slice(lines, 1, F.greatest(F.size(lines) - 1, F.lit(0))))
    opens = lambda x: ~F.coalesce((x["line"]["level"] == x["before"]["level"]) & (F.trim(x["before"]["words"]) != ""), F.lit(False))
    marked = lambda x: F.concat(F.when(opens(x), F.concat(F.lit(_BORDER), x["line"]["level"].cast("string"), F.lit(" "))).otherwise("\n"), F.translate(x["line"]["words"], _BORDER, " "))
    joined = F.array_join(F.transform(F.arrays_zip(F.col(lines).alias("line"), before.alias("before")), marked), "")
    found = F.transform(F.split(joined, _BORDER), lambda x: F.struct(F.substring_index(x, " ", 1).try_cast("int").alias("level"), _hash(F.regexp_replace(x, r"^\d+ ", "")).alias("hash")))
    return F.array_distinct(F.filter(found, lambda x: x["level"].isNotNull() & x["hash"].isNotNull()))


def _hash(text: Column) -> Column:
    """The hash of a passage's words in lower case; NULL without words."""
    plain = F.trim(F.regexp_replace(F.lower(text), WORD_BREAK, " "))
    return F.when(plain != "", F.xxhash64(plain))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """``message_id, text`` (own words, without attribution lines), ``own`` (their hash), ``quotes`` (hashes, nearest level first), ``paragraphs``."""
    lines = messages.select("message_id", _parsed(F.col("text")).alias("all")).select("message_id", _without_attributions("all").alias("lines"))
    lines = lines.withColumn("levels", F.array_sort(F.array_distinct(F.filter(F.transform("lines", lambda x: x["level"]), lambda level: level > 0))))
    texts = lines.select("message_id", F.rtrim(_at(0)).alias("text"), F.transform("levels", lambda level: _at(level)).alias("passages"), _paragraphs("lines").alias("paragraphs"))
    return texts.select("message_id", "text", _hash(F.col("text")).alias("own"), F.array_compact(F.transform("passages", lambda x: _hash(x))).alias("quotes"), "paragraphs")


def _roots(parents: DataFrame) -> DataFrame:
    """``message_id, root``: where each reply's parents lead. Every round doubles the steps of those not there yet."""
    roots = parents.select("message_id", F.col("parent_id").alias("root"), F.lit(True).alias("moved"))
    while True:
        further = roots.select(F.col("message_id").alias("root"), F.col("root").alias("further"))
        going = roots.where("moved").join(further, "root", "left").select("message_id", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved"))
        roots = stored(roots.where("not moved").union(going), "quotation_roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message: ``conversation_id, turn, message_id, parent_id, text``.

    ``messages`` has ``message_id`` (long, ascending in time) and ``text``. The parent is the earlier message whose own
    words are quoted at the lowest level; where several messages have these words, the one that quotes the same passage
    as the reply does at the next level, else the first. A quote of single paragraphs, or of several messages, leads to the
    latest message that was the first to write one of its paragraphs. ``conversation_id`` is the first message that parents lead to,
    and ``turn`` counts a conversation's messages in order of time, so a reply always comes after its parent. ``text`` has no quotes.

    Quotes of unknown messages are dropped too. Messages without quotes, with empty or NULL texts, open a conversation.
    Exact repeats of a row are one message; rows that share an id but not their text are numbered one after the other.
    Messages without an id are left out, as nothing orders them.
    """
    parsed = stored(parse_quotes(messages.where("message_id is not null").select("message_id", "text").distinct()), "quotations")
    # A paragraph, the words alone, and the words with the passage that they answer.
    keys = lambda own, quoted: F.array(F.struct(F.lit(1).alias("sure"), F.xxhash64(own).alias("key")), F.struct(F.lit(2).alias("sure"), F.xxhash64(own, quoted).alias("key")))
    paragraphs = parsed.select("message_id", F.inline("paragraphs")).select("message_id", "level", F.lit(0).alias("sure"), F.col("hash").alias("key"))
    originals = parsed.where("own is not null").select("message_id", F.inline(keys(F.col("own"), F.get("quotes", F.lit(0)))))
    originals = originals.union(paragraphs.where("level = 0").select("message_id", "sure", "key")).groupBy("sure", "key").agg(F.min("message_id").alias("original"))
    quoted = parsed.select("message_id", F.posexplode("quotes").alias("level", "passage"), "quotes")
    quoted = quoted.select("message_id", F.col("level") + 1, F.inline(keys(F.col("passage"), F.get("quotes", F.col("level") + 1)))).union(paragraphs.where("level > 0"))
    found = quoted.toDF("message_id", "level", "sure", "key").join(originals, ["sure", "key"]).where("original < message_id")
    parents = found.groupBy("message_id").agg(F.max_by("original", F.struct(-F.col("level"), F.col("sure"), F.col("original"))).alias("parent_id"))
    parents = stored(parents, "quotation_parents")

    linked = parsed.select("message_id", "text").join(parents, "message_id", "left").join(_roots(parents), "message_id", "left")
    linked = stored(linked.withColumn("conversation_id", F.coalesce("root", "message_id")), "quotation_links")
    turns = position_within(linked.select("conversation_id", "message_id", "parent_id", "text"), ["conversation_id"], ["message_id", F.xxhash64("text")], name="turn")
    return turns.select("conversation_id", "turn", "message_id", "parent_id", "text")
