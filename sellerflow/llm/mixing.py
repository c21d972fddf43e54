"""Mixing sources to target weights.

The documents of each source are cut into blocks of equal size, and a schedule deals one block to each slot. It is a
Pfair schedule: with weight w, block k of a source may start at slot k / w and must be dealt by slot (k + 1) / w, and of
all blocks that may start the one with the earliest deadline goes first. After any number of slots, each source is then
less than one block away from its share, however small its weight and however long the mixture.

The schedule is made once, from the number of documents of each source. Large tables get larger blocks, so it has a
limited number of slots; every document finds its slot by itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.ordering import position_within
from sellerflow.llm.text import read_documents

#: Documents in a block, unless that makes too many slots.
BLOCK = 16
#: Slots up to which blocks keep that size. Each source takes one slot at least.
SLOTS = 1 << 20
#: Without given weights, a source's weight is its number of documents to this power: large sources give way to small ones.
SMOOTHING = 0.9
#: Weights are fractions of this number.
_UNIT = 1 << 48


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, list[int]]:
    """The slots of each source, up to the one in which the last source has been dealt its number of blocks."""
    whole = sum(weights[name] for name in blocks)
    share = {name: max(1, round(weights[name] / whole * _UNIT)) for name in blocks}
    unit = sum(share.values())
    window = lambda name, k: (k * unit // share[name], -(-(k + 1) * unit // share[name]), name, k)
    waiting = [window(name, 0) for name in blocks]
    heapq.heapify(waiting)
    ready, slots, short, slot = [], {name: [] for name in blocks}, len(blocks), 0
    while short:
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, name, k = heapq.heappop(ready)
        slots[name].append(slot)
        short -= k + 1 == blocks[name]
        heapq.heappush(waiting, window(name, k + 1))
        slot += 1
    return slots


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source", block: int = BLOCK, smoothing: float = SMOOTHING) -> DataFrame:
    """The rows of ``docs`` with ``place``, their order in the mixture, and ``copy``, how often they came before.

    The mixture ends when each source has been dealt in full once. Until then, sources with fewer documents than
    their weight asks for start again, so every document is in the mixture at least once and no source is cut.
    Places run from 0 without gaps. Within a source the order is that of hashed ids.

    ``weights`` has a positive weight for each source (a ValueError names sources without one). There can be any number
    of sources, as long as the driver can hold a row for each. A NULL source is the source "". Repeated rows are
    documents of their own. An empty table gives an empty mixture. Columns named ``place`` and ``copy`` are replaced.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    docs = docs.drop("place", "copy")
    sizes = {row["name"]: row["count"] for row in docs.groupBy(name.alias("name")).count().toLocalIterator()}
    if weights is not None and (unknown := sizes.keys() - weights.keys()):
        raise ValueError(f"no weight for {sorted(unknown)[:10]}")
    weights = {x: weights[x] if weights else n**smoothing for x, n in sizes.items()}
    documents = max((n / weights[x] for x, n in sizes.items()), default=0) * sum(weights.values())
    block = max(block, round(documents / SLOTS))
    dealt = schedule({x: -(-n // block) for x, n in sizes.items()}, weights)
    # A row for each source, and as many slots in all as the schedule has.
    plan = docs.sparkSession.createDataFrame([(x, n, dealt[x]) for x, n in sizes.items()], "_source string, _size long, _slots array<int>")

    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    numbered = position_within(docs.withColumn("_source", name), ["_source"], order, name="_at").join(F.broadcast(plan), "_source")
    copies = F.sequence(F.lit(0).cast("long"), F.expr(f"(size(_slots) * {block}L - 1 - _at) div _size"))
    at = F.expr("_at + copy * _size")
    slot = F.get("_slots", (at / block).cast("int")).cast("long")
    return numbered.withColumn("copy", F.explode(copies)).withColumn("place", slot * block + at % block).select(*docs.columns, "copy", "place")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order of all documents in a mixture in which the largest sources give way to the smaller ones."""
    return mix(read_documents(spark, data_dir).select("doc_id", "source"))
