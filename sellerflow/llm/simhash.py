"""Near-duplicate groups by SimHash.

Each text gets a 64-bit fingerprint of its word shingles. To find fingerprints that differ in few bits, each is
mapped to the number of set bits in each of its segments. Two fingerprints that differ in d bits have counts at a
Manhattan distance of d at most, so close counts are a necessary condition. The range join on counts is a join on
grid cells: both sides visit all cells within half the distance, and meet in one. Then the bits themselves are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerflow.llm.components import components
from sellerflow.llm.text import read_documents, row_key, stored
from sellerflow.session import ship_package

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Hashes whose bits are counted at once.
_AT_ONCE = 1 << 16
#: Every other bit: the low bit of each two-bit segment.
_LOW = 0x5555555555555555


def fingerprint(text: bytes, size: int) -> int:
    """64 bits, each set if it is set in over half of the XXH64 hashes of the shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.append(0, ends[:-1])[:max(1, len(words) - size + 1)].tolist()
    ends = (ends[size - 1:] if len(words) >= size else ends[-1:]) - 1
    joined = b" ".join(words)
    shingles = [joined[a:b] for a, b in zip(starts, ends.tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)).view(np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(hashes[k:k + _AT_ONCE], axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), _AT_ONCE))
    return int(np.packbits(2 * counts > len(shingles), bitorder="little").view(np.int64)[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), size) for text in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(found, pa.int64())], names=["doc_id", "row", "bits"])

    return run


def segment_counts(bits: Column) -> Column:
    """The number of set bits in each of the 32 two-bit segments, packed into two bits each."""
    high = F.shiftrightunsigned(bits, 1)
    both = bits.bitwiseAND(high).bitwiseAND(F.lit(_LOW))
    one = bits.bitwiseXOR(high).bitwiseAND(F.lit(_LOW))
    return one.bitwiseOR(F.shiftleft(both, 1))


def _field(cell: Column, k: Column) -> Column:
    return F.call_function("shiftright", cell, k).bitwiseAND(F.lit(3))


def _moved(cell: Column, k: Column, step: int) -> Column:
    """The cell with the count at bit ``k`` one higher or lower; a count of 0 to 2 never carries into the next."""
    changed = (_field(cell, k) + F.lit(step)).bitwiseXOR(_field(cell, k))
    return cell.bitwiseXOR(F.call_function("shiftleft", changed.cast("long"), k))


def _cells(counts: Column, radius: int) -> Column:
    """Grid cells within a Manhattan distance of ``radius``: one segment's count goes up or down at each step."""
    found = F.array(counts)
    for _ in range(radius):
        moved = F.flatten(F.transform(found, lambda cell: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(62), F.lit(2)), lambda k: F.array(
            F.when(_field(cell, k) < 2, _moved(cell, k, 1)), F.when(_field(cell, k) > 0, _moved(cell, k, -1)))))))
        found = F.array_distinct(F.array_compact(F.concat(found, moved)))
    return found


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a, b`` of nodes whose fingerprints differ in ``max_distance`` bits or fewer.

    ``prints`` has a ``node`` (long) for each distinct fingerprint ``bits``. No pair is missed.

    A fingerprint visits up to 65 cells at the default distance, and is alone in most of them. Only cells with several visitors
    are joined. Visits are dealt by the upper half of the counts, which half of a fingerprint's cells have in common: they
    travel together, and so compress well, however many partitions there are.

    Spark doesn't count on so many cells when it estimates sizes, so the merge join is asked for: else it could broadcast them.
    """
    cells = prints.select("node", "bits", F.explode(_cells(segment_counts(F.col("bits")), (max_distance + 1) // 2)).alias("cell"))
    upper = F.shiftright("cell", 32)
    visited = cells.repartition(upper).withColumn("visitors", F.count("*").over(Window.partitionBy("cell", upper)))
    cells = stored(visited.where("visitors > 1").select("node", "bits", "cell"), "shared_cells")
    near = (F.col("x.cell") == F.col("y.cell")) & (F.col("x.node") < F.col("y.node")) & (F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_distance)
    return cells.alias("x").join(cells.alias("y").hint("merge"), near).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id, row`` (``xxhash64(doc_id, text)``), ``bits`` (the fingerprint), ``component_id``, the smallest id in its group, and ``component``, the group's smallest fingerprint.

    Documents are linked if their fingerprints differ in ``max_distance`` bits or fewer, and groups are what links
    connect. Words are lower-cased (A to Z) and split at ASCII white space; a text with fewer words than a shingle is
    one shingle, and a text without words (or NULL) has fingerprint 0, which links like any other.

    Documents with the same fingerprint are one node from the start, so thousands of copies make no pairs. Repeated
    rows are returned as often as given. Groups depend on texts alone: unrelated documents that share an id, or have none,
    stay apart. ``component_id`` is NULL if no document of the group has an id.

    Tables with a row for each fingerprint or group are merge-joined: a broadcast would gather them in the driver's memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    prints = stored(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, row long, bits long"), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "fingerprint_nodes")
    grouped = components(link_fingerprints(nodes.select("bits", F.col("bits").alias("node")), max_distance))
    groups = nodes.join(grouped.withColumnRenamed("node", "bits"), "bits", "left").select("bits", "least", F.coalesce("component", "bits").alias("component"))
    named = groups.join(groups.groupBy("component").agg(F.min("least").alias("component_id")).hint("merge"), "component")
    return prints.join(named.hint("merge"), "bits").select("doc_id", "row", "bits", "component_id", "component")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest id (of several, any one text).

    A document without an id stands for its group only if no other has one.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))["row"]
    heads = found.groupBy("component").agg(first.alias("_row")).select("_row")
    return docs.withColumn("_row", row_key()).join(heads.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document, as hexadecimal digits, and its group of near duplicates."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
