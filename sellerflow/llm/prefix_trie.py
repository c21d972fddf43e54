"""Conversation prefix trie: which beginnings conversations share, and what sharing them saves.

A turn's role and text become an id of fixed width, so a conversation is a string of bytes. Strings in order go into
adaptive radix trees: a node's layout grows with its number of children, and a path without branches is one node. Bytes
that lie inside an id are no beginning of anything, so only depths at the border of a turn are returned.

Each tree holds a limited run of neighbouring strings. Only the beginnings of a run's first and last string can go on in
other runs. All counts are sums in which a run leaves out what the last string before it has counted already, so those few
nodes are added up afterwards, and a beginning that a third of all conversations share is no more than one row a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.ordering import position_within, slice_number
from sellerflow.llm.text import stored
from sellerflow.session import ship_package

#: Bytes of a turn's id: 12 of its hash, then the code points of its text as 4 bytes, highest first.
WIDTH = 16
#: Strings and bytes that a tree holds at most, but for one string of any length.
RUN_STRINGS = 50_000
RUN_BYTES = 8 << 20
#: Conversation ids that are joined to one piece of text.
PIECE_IDS = 1024

_NODE_DDL = ("run long, depth long, node binary, above binary, conv_id long, parent_conv_id long, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_NODE_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string()]
_NODE_NAMES = [part.split()[0] for part in _NODE_DDL.split(", ")]


class Node:
    """A path of bytes and the nodes below it.

    Up to 16 nodes are found by a search in the list of their first bytes, up to 48 by an index of 256 places, and more
    stand in 256 places themselves.
    """

    __slots__ = ("path", "row", "index", "below")

    def __init__(self, path: bytes, row: int | None = None):
        self.path, self.row, self.index, self.below = path, row, bytearray(), []

    def find(self, byte: int) -> Node | None:
        if self.index is None:
            return self.below[byte]
        at = self.index.find(byte) if len(self.below) <= 16 else self.index[byte] - 1
        return self.below[at] if at >= 0 else None

    def add(self, node: Node) -> None:
        if len(self.below) == 16:
            first, self.index = self.index, bytearray(256)
            for at, byte in enumerate(first):
                self.index[byte] = at + 1
        elif len(self.below) == 48:
            self.index, self.below = None, [self.below[at - 1] if at else None for at in self.index]
        byte = node.path[0]
        if self.index is None:
            self.below[byte] = node
        elif len(self.below) < 16:
            self.index.append(byte)
            self.below.append(node)
        else:
            self.below.append(node)
            self.index[byte] = len(self.below)

    def split(self, at: int) -> None:
        """Cut the path: the rest of it becomes the only node below."""
        lower = Node(self.path[at:], self.row)
        lower.index, lower.below = self.index, self.below
        self.path, self.row, self.index, self.below = self.path[:at], None, bytearray(), []
        self.add(lower)


def insert(root: Node, key: bytes, row: int) -> None:
    """Put a string into the tree; ``row`` is kept where it ends."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            node.split(next((i for i, (x, y) in enumerate(zip(node.path, key[at:at + len(node.path)])) if x != y), len(key) - at))
        at += len(node.path)
        if at == len(key):
            node.row = row
            return
        below = node.find(key[at])
        if below is None:
            node.add(Node(key[at:], row))
            return
        node = below


def _prefix_digests(key: bytes) -> list[bytes]:
    """A digest of the first 0, 1, 2 ... turns."""
    running = hashlib.sha256()
    found = [running.digest()]
    for at in range(0, len(key), WIDTH):
        running.update(key[at:at + WIDTH])
        found.append(running.copy().digest())
    return found


class _Sum:
    """What is known of the strings below a point: rows from ``first`` to ``last``, and nodes that wait for their parent."""

    __slots__ = ("n_convs", "least", "leaves", "saved", "first", "last", "children", "waiting")

    def __init__(self):
        self.n_convs, self.least, self.leaves, self.saved, self.first, self.last, self.children, self.waiting = 0, None, 0, 0, None, None, 0, []

    def add(self, n_convs, least, leaves, saved, first, last, children, waiting):
        self.n_convs, self.leaves, self.saved, self.children = self.n_convs + n_convs, self.leaves + leaves, self.saved + saved, self.children + children
        self.least = least if self.least is None or (least is not None and least < self.least) else self.least
        self.first = first if self.first is None else min(self.first, first)
        self.last = last if self.last is None else max(self.last, last)
        self.waiting += waiting


def tree_nodes(run: int, rows: list[tuple[bytes, int, int | None, str | None]]) -> list[list]:
    """Nodes of the tree over ascending strings ``key, n_convs, least id, digest of ids``, as rows of the node table.

    A first row with 0 conversations is the last string of the run before; what it counted isn't counted again. Nodes
    that other runs may hold too have their digest as ``node``, and their children have it as ``above``.
    """
    root = Node(b"")
    for row, (key, *_) in enumerate(rows):
        insert(root, key, row)
    earlier = rows[0][1] == 0
    border = {0: _prefix_digests(rows[0][0]) if earlier else [], len(rows) - 1: _prefix_digests(rows[-1][0])}
    walk = [(root, 0, None, _Sum())]
    for node, start, _, total in walk:
        walk += [(below, start + len(node.path), total, _Sum()) for below in node.below if below is not None]
    out = []
    for node, start, parent, total in reversed(walk):
        end = start + len(node.path)
        if node.row is not None:
            _, n_convs, least, _ = rows[node.row]
            alone = total.first is None
            # The string before counted as a leaf; with a string below it, it isn't one.
            total.add(n_convs, least, int(n_convs > 0) if alone else -int(n_convs == 0), 0, node.row, node.row, 0, [])
        for depth in range(end // WIDTH, start // WIDTH if parent else -1, -1):
            begun = earlier and total.first == 0
            length = int.from_bytes(rows[total.last][0][depth * WIDTH - 4:depth * WIDTH], "big") if depth else 0
            total.saved += (total.n_convs - (not begun)) * length
            if total.n_convs:
                shared = border[0][depth] if begun else border[len(rows) - 1][depth] if total.last == len(rows) - 1 else None
                ends = rows[node.row][3] if node.row is not None and depth * WIDTH == end else None
                for child in total.waiting:
                    child[3], child[5] = shared, None if shared else total.least
                total.waiting = [[run, depth, shared, None, total.least, None, total.n_convs, total.children, total.leaves, total.saved, ends]]
                out += total.waiting
            total.children = int(not begun)
        if parent:
            parent.add(total.n_convs, total.least, total.leaves, total.saved, total.first, total.last, total.children, total.waiting)
    return out


def _nodes(most_strings: int, most_bytes: int):
    """Trees over runs of ordered strings."""
    def batch(run: int, rows: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*tree_nodes(run, rows)) if any(row[1] for row in rows) else [[]] * len(_NODE_TYPES), _NODE_TYPES)], names=_NODE_NAMES)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, at, number = [], 0, None, 0
        for part in batches:
            for slice_, key, *counts in zip(*(column.to_pylist() for column in part.columns)):
                if rows and (slice_ != at or len(rows) >= most_strings or held >= most_bytes):
                    yield batch(at << 32 | number, rows)
                    rows, held, number = [(rows[-1][0], 0, None, None)] if slice_ == at else [], 0, number + 1 if slice_ == at else 0
                at = slice_
                rows.append((key, *counts))
                held += len(key)
        if rows:
            yield batch(at << 32 | number, rows)

    return runs


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each sequence, joined by commas; they arrive in order."""
    at, running = None, None
    for batch in batches:
        done = []
        for sequence, piece in zip(batch.column("sequence").to_pylist(), batch.column("ids")):
            if sequence != at:
                if at is not None:
                    done.append((at, running.hexdigest()))
                at, running = sequence, hashlib.sha256()
            else:
                running.update(b",")
            running.update(piece.as_buffer())
        yield pa.record_batch([pa.array([x[k] for x in done], pa.string()) for k in (0, 1)], names=["sequence", "ends_sha256"])
    if at is not None:
        yield pa.record_batch([pa.array([at]), pa.array([running.hexdigest()])], names=["sequence", "ends_sha256"])


def _turn_id(role: Column, text: Column) -> Column:
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * WIDTH - 8), F.lpad(F.hex(F.length(text)), 8, "0"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per beginning that a conversation has: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id, place, role, text``; the turns of a conversation are ordered by ``place``, then role and text.
    A row without a place is no turn, but makes a conversation known that may have none. Every distinct sequence of first
    turns is a node, named by the smallest ``conv_id`` that starts with it and its ``depth``; the root has depth 0 and all
    conversations. ``n_children`` counts the sequences that are one turn longer, ``n_leaves`` those below (or the node
    itself) that no conversation goes beyond. ``saved_tokens`` is what a cache of beginnings saves in the subtree: for each
    node, the code points of its last text for all conversations but one. ``ends_sha256`` is the digest of the ids of the
    conversations that end there, ascending and joined by commas.

    NULL roles and texts count as empty. Rows without a ``conv_id`` are left out, repeated rows are repeated turns, and an
    empty table has no nodes. The ids of one conversation's turns, 16 bytes each, must fit one row.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.when(F.col("place").isNotNull(), F.struct("place", role.alias("role"), F.xxhash64(text).alias("text"), _turn_id(role, text).alias("id")))
    members = turns.where("conv_id is not null").select("conv_id", place.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    members = members.withColumn("key", F.unhex(F.array_join(F.transform("turns", lambda x: x["id"]), "")))
    members = stored(members.select("conv_id", "key", F.sha2("key", 256).alias("sequence")), "conversation_keys")

    numbered = position_within(members.select("sequence", "conv_id"), ["sequence"], ["conv_id"], name="at")
    pieces = numbered.groupBy("sequence", F.expr(f"at div {PIECE_IDS}").alias("piece")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("sequence", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ends = pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").mapInArrow(_digests, "sequence string, ends_sha256 string")
    strings = members.groupBy("sequence").agg(F.min("key").alias("key"), F.count("*").alias("n_convs"), F.min("conv_id").alias("least"))
    strings = stored(strings.join(ends, "sequence").select("key", "n_convs", "least", "ends_sha256"), "conversation_strings")

    slices = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = strings.select(slice_number(strings, ["key"], slices).alias("slice"), "*")
    before = dealt.groupBy("slice").agg(F.max("key").alias("key")).select(F.col("slice") + 1, "key", F.lit(0), F.lit(None), F.lit(None))
    ordered = dealt.union(before).repartitionByRange(slices, "slice").sortWithinPartitions("slice", "key")
    nodes = stored(ordered.mapInArrow(_nodes(RUN_STRINGS, RUN_BYTES), _NODE_DDL), "trie_nodes")

    # Nodes on the borders of runs: one row a run each.
    borders = nodes.where("node is not null").groupBy("node").agg(
        F.first("depth").alias("depth"), F.max("above").alias("above"), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"))
    borders = stored(borders, "trie_borders")
    named = borders.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id"))
    by_run = nodes.where("node is not null").select("run", F.col("node").alias("above")).join(named, "above")
    inner = nodes.where("node is null").join(by_run, ["run", "above"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    outer = borders.join(named, "above", "left").withColumn("parent_conv_id", F.col("above_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")]
    return inner.select(*columns).union(outer.select(*columns))
