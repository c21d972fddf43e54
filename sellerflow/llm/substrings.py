"""Substring deduplication: remove passages that also stand earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark shuffles the hashes by range of value and
finds, for each, the earliest place (smallest document id, then earliest start). All later windows with the same
hash are removed; windows that overlap or touch merge into maximal intervals of words.

What keeps the shuffle small: a task sends only the first place of each window to the group of its hash, and hashes of many
documents together, as packed arrays. Its other places are known to be repeats and go straight to the group of their
document, so a passage that a third of all documents share is one entry a task where its hash is looked up. A task deals
hashes to a limited number of groups at a time; larger tables take further rounds, each of which splits every group again.
That way the number of rows sent grows with the text, not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerflow.llm.text import WORD_BREAK, block_count, read_documents
from sellerflow.session import ship_package

WINDOW = 20
#: Words whose windows a task holds at once.
BLOCK_WORDS = 1_000_000
#: MB of text whose windows one group of hashes holds on average.
GROUP_MB = 8

#: Groups that one task deals hashes to in a round.
FAN = 256

_BASE = 0x9E3779B97F4A7C15
_SENT_DDL = "part int, hashes binary, docs binary, starts binary"
_ADDED = ["text", "n_words", "n_removed", "spans"]
_SPANS_DDL = "array<struct<start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of all windows of ``size`` items, from 64-bit hashes of the items, modulo 2**64.

    The difference of two prefix sums of ``word * base**position`` is a window's hash times the power of its
    start; the inverse power takes that out.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    powers = np.full(len(words), _BASE, np.uint64)
    inverse = np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * np.cumprod(inverse, dtype=np.uint64)[:len(words) - size + 1]


def _pack(values: np.ndarray) -> bytes:
    """The number of values, then the differences of neighbours, byte by byte, compressed."""
    steps = np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, values.itemsize)
    return len(values).to_bytes(4, "little") + pa.compress(steps.T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: list[bytes], dtype: type) -> np.ndarray:
    width, found = np.dtype(dtype).itemsize, [np.zeros(0, dtype)]
    for data in packed:
        if n := int.from_bytes(data[:4], "little"):
            steps = np.frombuffer(pa.decompress(data[4:], n * width, "zstd", asbytes=True), np.uint8)
            found.append(np.cumsum(steps.reshape(width, n).T.copy().view(dtype).ravel(), dtype=dtype))
    return np.concatenate(found)


def _group_heads(ordered: np.ndarray) -> np.ndarray:
    """For each of some ordered values, the index of the first that equals it."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))


def _dealt(part: np.ndarray, hashes: np.ndarray | None, docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One row for each part that gets something."""
    order = np.argsort(part, kind="stable")
    chosen = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
    columns = [pa.array([b"" if hashes is None else hashes[x].tobytes() for x in chosen], pa.binary()), *(pa.array([_pack(of[x]) for x in chosen], pa.binary()) for of in (docs, starts))]
    return pa.record_batch([pa.array([part[x[0]] for x in chosen], pa.int32()), *columns], names=["part", "hashes", "docs", "starts"])


def _group(hashes: np.ndarray, parts: int, step: int) -> np.ndarray:
    """The group of each hash; of ``step`` neighbouring groups, the first stands for all."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int32) // step * step


def _sent(ids: list[int], hashed: list[np.ndarray], size: int, parts: int, step: int) -> Iterator[pa.RecordBatch]:
    """The block's first place of each window, by hash, and its later places, by document (groups from ``parts`` on)."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    hashed = [hashed[i] for i in order]
    lengths = np.array([len(x) for x in hashed])
    docs = np.repeat(np.array(ids, np.int64)[order], lengths)
    starts = np.arange(len(docs), dtype=np.int64) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.flatnonzero(starts <= np.repeat(lengths, lengths) - size)
    hashes = window_hashes(np.concatenate(hashed), size)[whole]
    docs, starts = docs[whole], starts[whole].astype(np.int32)

    by_hash = np.argsort(hashes, kind="stable")
    heads = _group_heads(hashes[by_hash])
    first = by_hash[heads]
    later = np.sort(by_hash[(docs[first] != docs[by_hash]) | (starts[first] != starts[by_hash])])
    first = np.sort(by_hash[np.unique(heads)])
    yield _dealt(_group(hashes[first], parts, step), hashes[first], docs[first], starts[first])
    yield _dealt((parts + docs[later] % parts).astype(np.int32), None, docs[later], starts[later])


def _split(parts: int, step: int):
    """Deals the hashes of each group to smaller groups; rows of one group come together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            hashes = np.frombuffer(b"".join(row["hashes"] for row in held), np.uint64)
            return _dealt(_group(hashes, parts, step), hashes, _unpack([row["docs"] for row in held], np.int64), _unpack([row["starts"] for row in held], np.int32))

        held, n = [], 0
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                if row.column(0)[0].as_py() >= parts:
                    yield row
                    continue
                row = row.to_pylist()[0]
                if held and (row["part"] != held[0]["part"] or n >= BLOCK_WORDS):
                    yield done()
                    held, n = [], 0
                held.append(row)
                n += len(row["hashes"]) // 8
        if held:
            yield done()

    return run


def _windows(size: int, parts: int, step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashed, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = text.as_py().split()
                if len(found) < size:
                    continue
                ids.append(doc_id)
                hashed.append(np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)))
                held += len(found)
                if held >= BLOCK_WORDS:
                    yield from _sent(ids, hashed, size, parts, step)
                    ids, hashed, held = [], [], 0
        if ids:
            yield from _sent(ids, hashed, size, parts, step)

    return run


def _later(parts: int):
    """Places of windows that are not the first with their hash; one row for each group of documents."""
    def run(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        if part >= parts:
            return group.select(["part", "docs", "starts"]).set_column(0, "part", pa.array([part - parts] * len(group), pa.int32()))
        packed = {name: group.column(name).to_pylist() for name in group.column_names}
        hashes = np.frombuffer(b"".join(packed["hashes"]), np.uint64)
        docs, starts = _unpack(packed["docs"], np.int64), _unpack(packed["starts"], np.int32)

        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        again = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
        again = again[np.lexsort((starts[again], docs[again], hashes[again]))]
        first = again[_group_heads(hashes[again])]
        later = again[(docs[again] != docs[first]) | (starts[again] != starts[first])]
        later = later[np.lexsort((starts[later], docs[later]))]
        return pa.Table.from_batches([_dealt((docs[later] % parts).astype(np.int32), None, docs[later], starts[later])]).drop_columns("hashes")

    return run


def _intervals(size: int):
    """Merges the windows of each document of a group into maximal intervals."""
    def run(group: pa.Table) -> pa.Table:
        docs, starts = (_unpack(group.column(name).to_pylist(), dtype) for name, dtype in (("docs", np.int64), ("starts", np.int32)))
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        opens = np.ones(len(docs), bool)
        opens[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + size)
        ids, offsets = np.unique(docs[opens], return_index=True)
        spans = pa.StructArray.from_arrays([pa.array(starts[opens]), pa.array(starts[np.append(opens[1:], True)] + np.int32(size))], names=["start", "end"])
        return pa.table({"_id": pa.array(ids), "_spans": pa.ListArray.from_arrays(pa.array(np.append(offsets, opens.sum()), pa.int32()), spans)})

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the spans of words out of the texts; the columns before ``_body`` stay."""
    for batch in batches:
        carried = batch.schema.get_field_index("_body")
        rows = []
        for text, spans in zip(batch.column("_body"), batch.column("_spans").to_pylist()):
            text, spans = text.as_py(), spans or []
            n_words = len(text.split())
            if spans:
                at = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)] + [len(text)]
                # Rows that share an id may be shorter than the text whose spans these are.
                spans = [{"start": x["start"], "end": min(x["end"], n_words)} for x in spans if x["start"] < n_words]
                text = b"".join(text[a:b] for a, b in zip([0, *(at[x["end"]] for x in spans)], [*(at[x["start"]] for x in spans), len(text)]))
            rows.append((text, n_words, sum(x["end"] - x["start"] for x in spans), spans))
        text, n_words, n_removed, spans = zip(*rows) if rows else ([],) * 4
        yield pa.record_batch([*batch.columns[:carried], pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, _SPANS)],
                              names=[*batch.schema.names[:carried], *_ADDED])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` with ``text`` (what is left), ``n_words, n_removed, spans`` (intervals of words) behind the rest.

    A word goes if a window of ``window`` words covers it whose words also start earlier: in a document with a
    smaller id, or earlier in the same one. Windows are judged on the given texts, not on what is left of them.
    White space between kept words stays as it is.

    NULL texts count as empty and NULL ids as the smallest. Texts shorter than a window stay whole. An exact
    repeat of a row is the same document, so neither loses words to the other; rows that share an id but not
    their text lose the words at each other's repeated places. Other columns stay, but for those
    named like the results.
    Two different windows are taken for equal with odds of about 2**-64.
    """
    spark = docs.sparkSession
    ship_package(spark)
    carried = docs.drop(*_ADDED)
    texts = docs.select(*carried.columns, F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_id"), F.coalesce("text", F.lit("")).cast("binary").alias("_body"))
    parts = block_count(texts, "_body", GROUP_MB)
    steps = [FAN**k for k in range(64) if not k or FAN**k < parts][::-1]
    sent = texts.select("_id", "_body").mapInArrow(_windows(window, parts, steps[0]), _SENT_DDL)
    for step in steps[1:]:
        # As many tasks as groups, so that each has about as much to split as a block.
        sent = sent.repartition(parts, "part", F.pmod(F.xxhash64("docs"), F.lit(-(-parts // FAN)))).sortWithinPartitions("part").mapInArrow(_split(parts, step), _SENT_DDL)
    spans = (
        sent.groupBy("part").applyInArrow(_later(parts), "part int, docs binary, starts binary")
        .groupBy("part").applyInArrow(_intervals(window), f"_id long, _spans {_SPANS_DDL}")
    )
    added = StructType.fromDDL(f"text string, n_words long, n_removed long, spans {_SPANS_DDL}")
    return texts.join(spans, "_id", "left").select(*carried.columns, "_body", "_spans").mapInArrow(_cut, StructType([*carried.schema, *added]))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that stand earlier: counts and a digest."""
    left = remove_repeated_passages(read_documents(spark, data_dir).select("doc_id", "text"))
    kept = F.trim(F.regexp_replace("text", WORD_BREAK, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"), "spans")
