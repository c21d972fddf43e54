import hashlib
import random
from collections import defaultdict

import pytest

from sellerflow.llm import prefix_trie as trie

SCHEMA = "conv_id long, place int, role string, text string, depth string"


def brute_force(rows):
    turns = defaultdict(list)
    for i, place, role, text, _ in rows:
        if i is not None:
            turns[i] += [(place, role or "", text or "")] if place is not None else []
    sequences = {i: tuple(x[1:] for x in sorted(x)) for i, x in turns.items()}
    members = defaultdict(list)
    for i, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(i)
    out = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = ",".join(str(i) for i in sorted(i for i in ids if sequences[i] == node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(len(x) == len(node) + 1 for x in below), sum(not any(len(y) == len(x) + 1 and y[:-1] == x for y in below) for x in below),
                 sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns(rng):
    """Turns invented for the test: few different texts, so that conversations share beginnings."""
    rows = []
    for i in range(-20, 280):
        for place in range(rng.choice([0, 1, 2, 3, 3, 4, 9])):
            rows.append((i, 2 * place, rng.choice(["user", None]), rng.choice(["a", "bé", "", None, "long " * 9]) if place else "hello", "x"))
        rows.append((i, None, None, None, "x"))
    rows += [(500 + i, 0, "", f"own {i}", "x") for i in range(130)] + [(None, 0, "user", "lost", "x"), (700, 1, "b", "tie", "x"), (700, 1, "a", "tie", "x"), (700, 1, "a", "tie", "x")]
    return rows + [(i, place, "user", "on and on", "x") for i in (701, 702) for place in range(300)]


@pytest.mark.parametrize("most, piece", [(7, 3), (50_000, 1024)])
def test_against_brute_force(spark, monkeypatch, most, piece):
    monkeypatch.setattr(trie, "RUN_STRINGS", most)
    monkeypatch.setattr(trie, "PIECE_IDS", piece)
    rows = made_up_turns(random.Random(most))
    found = [tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_node_layouts():
    rng = random.Random(1)
    keys = sorted({bytes(rng.choices(range(256), k=rng.choice([1, 2, 3, 9]))) for _ in range(3000)})
    root = trie.Node(b"")
    for row in rng.sample(range(len(keys)), len(keys)):
        trie.insert(root, keys[row], row)
    assert root.index is None and len(root.below) == 256
    for row, key in enumerate(keys):
        node, at = root, 0
        while at + len(node.path) < len(key):
            at += len(node.path)
            node = node.find(key[at])
        assert key[at:] == node.path and node.row == row


def test_empty_table(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
