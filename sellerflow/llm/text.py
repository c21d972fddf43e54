"""What the operators share: the documents table, words, block sizes and intermediate tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.session import new_run_dir

#: Words are runs of characters other than ASCII white space; ``bytes.split`` in Python splits alike.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table (doc_id, text, lang, source, n_chars) below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def row_key() -> Column:
    """Tells rows apart by ``doc_id`` and ``text`` together: exact repeats of a row have the same key."""
    return F.xxhash64("doc_id", "text")


def block_count(texts: DataFrame, column: str, mb: int) -> int:
    """Blocks of about ``mb`` MB that the texts of a column make, at least one.

    One aggregation over the column: the size of a block, and so a task's memory, stays the same however many
    texts there are and whatever number of shuffle partitions the session has.
    """
    total = texts.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    return max(1, math.ceil(total / (mb << 20)))


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh folder of the shared output folder and read it back.

    Cuts the lineage: what follows survives the loss of the executors that computed the table.
    """
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
