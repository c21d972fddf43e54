"""Hard negatives: for an anchor and each of its nearest rows of the same label, rows of other labels that score almost as high.

The search is a vertical scan. Vectors are stored by dimension, in blocks of rows. For each anchor a block's dimensions are
read in the order of the anchor's magnitudes, so the partial inner products soon tell most. What the dimensions still to come
can add lies between sums of their least and greatest contributions; rows whose possible scores can't be among the first of
any window of scores leave the bitmap of candidates. The rows left at the end have exact scores.

One scan finds the nearest rows of the same label, a second one the rows of other labels in the windows below their scores.
Each meets every block with every chunk of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.llm.text import stored
from sellerflow.session import ship_package

#: Rows of a block, and anchors that are sent to a block together.
BLOCK_ROWS = 4096
CHUNK_ANCHORS = 256
#: Parts that blocks are dealt to, at most. Each part gets all anchors once, so what is sent grows with the rows, not their square.
MAX_PARTS = 256
#: Dimensions that are read between two looks at the bounds.
STRIDE = 8
_BLOCK_DDL = "ids binary, labels binary, dimensions array<binary>"
_FOUND_DDL = "anchor_id long, span int, vec_id long, score long"
_ANY = (-(1 << 62), 1 << 62)


def _block(rows: pa.Table) -> pa.RecordBatch:
    """The ids and labels of some rows, and one array of integers for each dimension."""
    values = rows.column("vector").combine_chunks()
    lengths = np.asarray(values.value_lengths())
    table = np.zeros((len(rows), lengths.max()), np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.asarray(values.flatten())
    ids, labels = (np.asarray(rows.column(name)).tobytes() for name in ("vec_id", "label"))
    return pa.record_batch([pa.array([ids]), pa.array([labels]), pa.array([[x.tobytes() for x in table.T]], pa.list_(pa.binary()))], names=["ids", "labels", "dimensions"])


def _blocks(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                rows = pa.Table.from_batches(held)
                whole = len(rows) // size * size
                yield from (_block(rows.slice(k, size)) for k in range(0, whole, size))
                held = rows.slice(whole).to_batches()
        if sum(map(len, held)):
            yield _block(pa.Table.from_batches(held))

    return run


def scan(dimensions: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, spans: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that may be among the first ``k`` of a span of scores, and their exact scores.

    ``dimensions`` has a row of integers for each dimension, ``candidates`` the columns to look at.
    """
    anchor = np.pad(anchor, (0, max(0, len(dimensions) - len(anchor))))[:len(dimensions)]
    order = np.argsort(-np.abs(anchor), kind="stable")
    given = anchor[order, None] * np.stack([dimensions.min(axis=1), dimensions.max(axis=1)], axis=1)[order]
    least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (given.min(axis=1), given.max(axis=1)))
    scores = np.zeros(len(candidates), np.int64)
    for n, dimension in enumerate(order, 1):
        scores += anchor[dimension] * dimensions[dimension][candidates]
        if n % STRIDE == 0 or n == len(order):
            low, high = scores + least[n], scores + most[n]
            keep = np.zeros(len(candidates), bool)
            for a, b in spans:
                # k rows that are sure to lie in the span set the score that others must be able to reach.
                sure = low[(low >= a) & (high <= b)]
                keep |= (high >= (a if len(sure) < k else np.partition(sure, len(sure) - k)[len(sure) - k])) & (low <= b)
            candidates, scores = candidates[keep], scores[keep]
    return candidates, scores


def _search(k: int, same: bool):
    """The first ``k`` rows of each block in each span of each anchor, of its own label or of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = (np.frombuffer(batch.column(name)[row].as_buffer(), np.int64) for name in ("ids", "labels"))
                dimensions = np.array([np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("dimensions")[row].values]).reshape(-1, len(ids))
                found = []
                for anchor in batch.column("anchors")[row].as_py():
                    candidates = np.flatnonzero(((labels == anchor["label"]) == same) & (ids != anchor["vec_id"]))
                    spans = [(x["low"], x["high"]) for x in anchor["spans"]]
                    candidates, scores = scan(dimensions, np.array(anchor["vector"], np.int64), candidates, spans, k)
                    for n, (low, high) in enumerate(spans):
                        inside = np.flatnonzero((scores >= low) & (scores <= high))
                        first = inside[np.lexsort((ids[candidates[inside]], -scores[inside]))[:k]]
                        found += [(anchor["vec_id"], n, *x) for x in zip(ids[candidates[first]].tolist(), scores[first].tolist())]
                columns = zip(*found) if found else ([],) * 4
                yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], names=["anchor_id", "span", "vec_id", "score"])

    return run


def meetings(blocks: DataFrame, n_blocks: int, anchors: DataFrame, n_chunks: int) -> DataFrame:
    """A row for each block with each chunk of anchors.

    Anchors are repeated for every part. Spark doesn't count on that when it estimates sizes, so the merge join is asked
    for: else it would broadcast all repeats. A task holds the blocks of a part, and the chunks pass by.
    """
    n_parts = min(n_blocks, MAX_PARTS)
    chunks = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_chunks)).alias("chunk")).agg(F.collect_list(F.struct("vec_id", "label", "vector", "spans")).alias("anchors"))
    chunks = chunks.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
    dealt = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(n_parts)).cast("int")).repartition(n_parts, "part")
    return chunks.join(dealt.hint("merge"), "part").select("ids", "labels", "dimensions", "anchors")


def _first(blocks: DataFrame, n_blocks: int, anchors: DataFrame, n_chunks: int, k: int, same: bool) -> DataFrame:
    """``anchor_id, span, vec_id, score, rank`` of the first ``k`` rows in each span; ``anchors`` has ``vec_id, label, vector, spans``."""
    found = meetings(blocks, n_blocks, anchors, n_chunks).mapInArrow(_search(k, same), _FOUND_DDL)
    order = Window.partitionBy("anchor_id", "span").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """One row per negative: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; anchors are the rows for which ``is_anchor`` holds. Components become
    ``floor(scale * x)``, and a score is the integer inner product with the anchor; the higher comes first, then the smaller
    id. The positives of an anchor are its first rows of the same label. The negatives of a positive are the first rows of
    other labels whose score is no higher than the positive's and at least ``percent`` % of it, numbered from 1.

    Rows with a NULL id, label, vector or component, or one that isn't finite, take no part. Shorter vectors count as
    filled up with zeros. Rows that share an id are never each other's positives or negatives; as anchors, the one with the
    smallest label and vector stands for them, and as candidates each row counts. A positive without a negative in reach, so any with a score
    below 0, has no row. Scores are exact as long as they fit 62 bits.
    """
    ship_package(vectors.sparkSession)
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~unfit)
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), quantised.alias("vector"), is_anchor.alias("is_anchor"))
    blocks = stored(rows.select("vec_id", "label", "vector").mapInArrow(_blocks(BLOCK_ROWS), _BLOCK_DDL), "vector_blocks")
    anchors = stored(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "anchors")
    n_blocks, n_chunks = max(1, blocks.count()), -(-anchors.count() // CHUNK_ANCHORS) or 1

    span = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    near = _first(blocks, n_blocks, anchors.withColumn("spans", F.array(span(*map(F.lit, _ANY)))), n_chunks, positives, True)
    near = stored(near.select(F.col("anchor_id").alias("vec_id"), (F.col("rank") - 1).alias("span"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    spans = near.groupBy("vec_id").agg(F.array_sort(F.collect_list(F.struct("span", "positive_score"))).alias("found"))
    lowest = lambda score: F.ceil(score.cast("decimal(20,0)") * F.lit(percent) / F.lit(100))
    spans = spans.select("vec_id", F.transform("found", lambda x: span(lowest(x["positive_score"]), x["positive_score"])).alias("spans"))
    hard = _first(blocks, n_blocks, anchors.join(spans, "vec_id"), n_chunks, negatives, False)
    hard = hard.select(F.col("anchor_id").alias("vec_id"), "span", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return hard.join(near, ["vec_id", "span"]).select(F.col("vec_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
