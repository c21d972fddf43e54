"""Token counts of documents, without tokenizing documents.

The corpus is split into pre-tokens (runs of characters between white space). Each distinct pre-token is tokenized
once, and only its number of pieces is kept. Documents then need no ids: their pre-token frequencies, counted within
each row, join the piece counts, and a sum follows. The pre-tokens that make up most of the text are few and are
broadcast, so their frequencies are never shuffled; the long tail of rare ones takes an ordinary join.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.llm.text import read_documents, row_key, stored, words
from sellerflow.llm.tokenizers import text_encoder, tokenizer_path
from sellerflow.session import ship_package

TOKEN_LIMIT = 2048
#: Pre-tokens that are broadcast at most, and the bytes that each may have.
FREQUENT = 400_000
FREQUENT_BYTES = 40


def _pieces(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path).encoder
        for batch in batches:
            found = [len(ids) // 4 for ids in encoder.encode(batch.column(0).to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.int32())], names=["word", "n", "pieces"])

    return run


def _frequent(vocabulary: DataFrame, most: int) -> DataFrame:
    """The pre-tokens above a frequency that ``most`` of them reach at most."""
    step = F.floor(F.log2("n") * 8)
    above, least = 0, None
    for row in vocabulary.where(F.octet_length("word") <= FREQUENT_BYTES).groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        above += row["count"]
        if above > most:
            break
        least = row["step"]
    chosen = F.lit(False) if least is None else (F.octet_length("word") <= FREQUENT_BYTES) & (step >= least)
    return vocabulary.withColumn("frequent", chosen)


def _with_frequencies(texts: DataFrame) -> DataFrame:
    """``words`` becomes ``frequencies``: the distinct words of the row, each with the number of times that it is there."""
    place = F.sequence(F.lit(1), F.size("words"))
    last = F.filter(place, lambda i: ~F.get("ordered", i - 1).eqNullSafe(F.get("ordered", i)))
    counted = F.zip_with("last", F.array_prepend(F.col("last"), F.lit(0)), lambda at, before: F.struct(F.get("ordered", at - 1).alias("word"), (at - before).alias("n")))
    # In order, equal words stand together, and the distance between the last places of two words is the second one's frequency.
    texts = texts.withColumn("ordered", F.sort_array("words")).withColumn("last", F.when(F.size("words") > 0, last))
    return texts.withColumn("frequencies", F.slice(counted, F.lit(1), F.size("last"))).drop("words", "ordered", "last")


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: ``doc_id, n_bytes`` (UTF-8) and ``n_tokens``, without begin, end or added tokens.

    ``tokenizer`` is a file of the tokenizers library whose pre-tokens hold no white space. NULL texts count as
    empty. Exact repeats of a row are returned once; rows that share an id but not their text stay apart.
    ``frequent`` bounds the pre-tokens that are broadcast; it doesn't change the result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", row_key().alias("row"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), words(F.col("text")).alias("words"))
    vocabulary = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = _frequent(stored(vocabulary.mapInArrow(_pieces(tokenizer), "word string, n long, pieces int"), "vocabulary"), frequent)
    known = F.broadcast(vocabulary.where("frequent").select("word", "pieces"))

    common = (
        _with_frequencies(texts).select("doc_id", "row", "n_bytes", F.posexplode_outer("frequencies").alias("at", "found"))
        .select("doc_id", "row", "n_bytes", "at", "found.*").join(known, "word", "left")
        .groupBy("row", "doc_id", "n_bytes").agg(F.sum(F.col("n") * F.col("pieces")).alias("common"), F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("copies"))
    )
    rare = (
        texts.select("row", F.explode("words").alias("word")).join(known, "word", "left_anti")
        .repartition("word").groupBy("word", "row").agg(F.count("*").alias("n"))
        .join(vocabulary.where("not frequent").select("word", "pieces"), "word")
        .groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("rare"))
    )
    total = F.coalesce("common", F.lit(0)) + F.coalesce("rare", F.lit(0))
    return common.join(rare, "row", "left").select("doc_id", "n_bytes", (total / F.col("copies")).cast("long").alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of each document, and whether it is longer than a context of 2048."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
