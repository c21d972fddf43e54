"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns a DataFrame, which is written as Parquet and read
again for the next. All but the last return the columns of the documents table; the mixture adds the order of its documents,
as stored files have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.llm import mixing, packing, quality, simhash, substrings
from sellerflow.llm.text import read_documents, stored
from sellerflow.llm.tokenizers import tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that too many texts of their source share."""
    return quality.passing(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand earlier; those of which nothing is left go."""
    left = substrings.remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A mixture of the documents' sources, small ones repeated: behind their columns, ``copy`` and ``place`` in the mixture."""
    return mixing.mix(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 4096 ids in the order of the mixture, as pieces of documents and their copies."""
    ordered = docs.repartitionByRange("place").sortWithinPartitions("place")
    return packing.pack_documents(ordered, tokenizer_path("word_bpe_49k.json"), carry=["copy", "place"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", new_passages),
    ("source_mixture", mixture),
    ("packed_sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table below ``data_dir`` and returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
