"""URL filters: allow or block web addresses by rules on hosts and paths.

Every address is expanded into the expressions that a rule could have for it: the ends of its host at a dot, with the
starts of its path. A short prefix of each expression's hash is joined to those of the rules, and the full digest
confirms a hit. Of all rules that fit, the longest decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a hash that are joined on.
PREFIX_DIGITS = 8
#: Parts that the addresses with one expression are dealt to; a third of all pages may share a host.
SALTS = 16


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path without query and fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashed(frame: DataFrame) -> DataFrame:
    digest = F.sha2(F.concat("rule_host", F.lit("\n"), "rule_path"), 256)
    return frame.withColumn("digest", digest).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``pages`` has ``page_id, url``; ``rules`` has ``host, path, verdict`` (``allow`` or ``block``). A rule fits its host
    and all subdomains if the address's path starts with the rule's. The longest rule wins; of several with that length
    the one with the longer host, and of equal ones ``block``. ``rule`` is its host and path. Without a fitting rule it
    is NULL and the verdict is ``default``.

    An address that is NULL or lacks ``://`` has an empty host and path. Repeated rows are answered each. NULL hosts and
    paths of rules count as empty. The driver sees only which numbers of labels and path lengths the rules have.
    """
    rules = rules.select(F.coalesce("host", F.lit("")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict").distinct()
    shape = F.struct(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("length"))
    shapes = F.array(*[F.struct(F.lit(row.labels).alias("labels"), F.lit(row.length).alias("length"))
                       for row in rules.select(shape.alias("shape")).distinct().select("shape.*").sort("labels", "length").collect()]).cast("array<struct<labels:int,length:int>>")

    host, path = _host_and_path(F.col("url"))
    urls = pages.groupBy("page_id", "url").agg(F.count("*").alias("copies")).withColumns({"host": host, "path": path, "labels": F.split(host, r"\.")})
    fits = F.filter(shapes, lambda x: (x["labels"] <= F.size("labels")) & (x["length"] <= F.length("path")))
    expressions = urls.withColumn("shape", F.explode_outer(fits)).withColumns({
        "rule_host": F.array_join(F.slice("labels", F.size("labels") - F.col("shape.labels") + 1, F.col("shape.labels")), "."),
        "rule_path": F.substring("path", F.lit(1), F.col("shape.length")),
        "salt": F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"),
    })
    salted = _hashed(rules).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    length = F.length("r.rule_host") + F.length("r.rule_path")
    hit = F.when(F.col("r.verdict").isNotNull(), F.struct(
        length.alias("length"), F.length("r.rule_host").alias("host_length"), (F.col("r.verdict") == "block").alias("blocks"),
        F.concat("r.rule_host", "r.rule_path").alias("rule"), F.col("r.verdict").alias("verdict")))
    same = (F.col("u.salt") == F.col("r.salt")) & (F.col("u.prefix") == F.col("r.prefix")) & (F.col("u.digest") == F.col("r.digest"))
    judged = _hashed(expressions).alias("u").join(salted.alias("r"), same, "left").groupBy("page_id", "url").agg(
        F.first("host").alias("host"), F.first("path").alias("path"), F.first("copies").alias("copies"), F.max(hit).alias("hit"))
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
