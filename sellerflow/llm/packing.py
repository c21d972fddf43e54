"""Packing: cut token sequences of documents into pieces and fill windows of equal capacity with them.

A task tokenizes its documents and packs them by itself, some tens of windows at a time, so nothing is shuffled.
The pieces of a group are dealt to its windows by Karmarkar-Karp differencing: start with one partial partition per
piece, and again and again merge the two with the largest imbalance, putting the heaviest window of one together with
the lightest of the other. That gives windows of almost the same length. A group is closed just before its windows
would be full; if a window exceeds the capacity even so, the group gets one more.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sellerflow.llm.text import read_documents
from sellerflow.llm.tokenizers import slices, text_encoder, tokenizer_path
from sellerflow.session import ship_package

CAPACITY = 4096
#: The id after each document.
END_ID = 2
#: Windows that are filled together.
GROUP_WINDOWS = 32
#: Documents are cut into pieces of at most this part of a window; with a few pieces to a window they can be balanced.
PIECES = 8
#: Tokens left free in each window of a group for what imbalance remains.
MARGIN = 48
#: MB of texts that are tokenized together.
_MB = 12


def differencing(lengths: list[int], windows: int) -> list[int]:
    """The window of each piece, such that the windows' sums are nearly equal."""
    heap = []
    for k, length in enumerate(lengths):
        loads = np.zeros(windows, np.int64)
        loads[0] = length
        heap.append((-length, k, loads, [[k], *([] for _ in range(windows - 1))]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, loads, held = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        loads = loads + other[::-1]
        order = np.argsort(-loads, kind="stable")
        loads = loads[order]
        held = [a + b for a, b in zip(held, reversed(others))]
        heapq.heappush(heap, (int(loads[-1] - loads[0]), k, loads - loads[-1], [held[i] for i in order]))
    out = [0] * len(lengths)
    for window, pieces in enumerate(heap[0][3] if heap else ()):
        for piece in pieces:
            out[piece] = window
    return out


def fill(lengths: list[int], capacity: int) -> list[int]:
    """The window of each piece: as few windows as hold all, one more as long as one exceeds the capacity."""
    windows = max(1, math.ceil(sum(lengths) / capacity))
    while True:
        found = differencing(lengths, windows)
        if not lengths or np.bincount(found, weights=lengths).max() <= capacity:
            return found
        windows += 1


def _packed(path: str, capacity: int, end_id: int | None, carried: pa.Schema):
    names, types = [*_NAMES, *carried.names], [*_TYPES, *carried.types]

    def rows(pieces: list[tuple], sequence: int) -> tuple[pa.RecordBatch, int]:
        window = fill([len(ids) for _, _, ids, _ in pieces], capacity)
        filled, out = [0] * (max(window) + 1), []
        for ((doc_id, *others), start, ids, tokens), at in zip(pieces, window):
            out.append((doc_id, start, len(ids), ids.tobytes(), tokens, sequence + at, filled[at], *others))
            filled[at] += len(ids)
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), types)], names=names), sequence + len(filled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(path), np.array([] if end_id is None else [end_id], "<u4")
        sequence, pieces, free = TaskContext.get().partitionId() << 32, [], (capacity - MARGIN) * GROUP_WINDOWS
        for part in (part for batch in batches for part in slices(batch, batch.num_columns - 1, _MB)):
            encoded, ends = encoder.encode(part.column(part.num_columns - 1))
            for row, a, b in zip(zip(*(column.to_pylist() for column in part.columns[:-1])), [0, *ends[:-1].tolist()], ends.tolist()):
                ids, start = np.concatenate([encoded[a:b], end]), 0
                while start < len(ids):
                    piece = ids[start:start + min(free, max(1, capacity // PIECES))]
                    pieces.append((row, start, piece, len(ids)))
                    start, free = start + len(piece), free - len(piece)
                    if not free:
                        done, sequence = rows(pieces, sequence)
                        yield done
                        pieces, free = [], (capacity - MARGIN) * GROUP_WINDOWS
        if pieces:
            yield rows(pieces, sequence)[0]
        # The worker lives on; what Arrow keeps for reuse would add to the memory of other stages.
        pa.default_memory_pool().release_unused()

    return run


_DDL = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int | None = END_ID, carry: Sequence[str] = ()) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``, then the columns of ``docs`` named in ``carry``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers, ``start`` its place in the document of
    ``doc_tokens`` ids, and ``offset`` its place in the sequence. Each id of each document, with ``end_id`` after the
    last, is in one piece. Within a partition, sequences follow the order of the rows. ``tokenizer`` is a file of the tokenizers library whose pre-tokens hold no white space.

    NULL texts count as empty: one piece with the end id only (none, if there is no end id). Repeated rows are packed
    as often as given. A task's last group may be nearly empty, so input of many tiny partitions should be coalesced.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), *carry, F.coalesce("text", F.lit("")))
    carried = docs.select(*carry).schema
    return texts.mapInArrow(_packed(tokenizer, capacity, end_id, to_arrow_schema(carried)), StructType([*StructType.fromDDL(_DDL), *carried]))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
