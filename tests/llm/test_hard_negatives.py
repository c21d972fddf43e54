import math
import random

from pyspark.sql import functions as F

from sellerflow.llm import hard_negatives
from sellerflow.llm.hard_negatives import mine

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, anchors, k, percent):
    fit = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
           if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, label in (row for row in fit if row[0] % anchors == 0):
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in fit if j != i)
        for s, j, _ in [x for x in ranked if x[2] == label][:k]:
            hard = [x for x in ranked if x[2] != label and percent * -s <= 100 * -x[0] <= 100 * -s][:k]
            out |= {(i, j, rank, x[1], -s, -x[0]) for rank, x in enumerate(hard, 1)}
    return out


def test_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 37)
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", 5)
    rng = random.Random(2)
    vector = lambda: [rng.randint(-64, 64) / 64 for _ in range(rng.choice([20, 20, 20, 11]))]
    rows = [(i, vector(), rng.choice([0, 0, 1, 2]), "x") for i in range(400)]
    rows += [(400 + i, rows[7 * i][1], i % 3, "x") for i in range(50)]
    rows += [(500, None, 1, "x"), (510, [], 1, "x"), (520, [math.nan, 1.0], 1, "x"), (521, [math.inf], 1, "x"), (530, [None, 1.0], 1, "x"), (540, vector(), None, "x"), (None, vector(), 1, "x"), (550, [0.0] * 20, 7, "x")]
    found = [tuple(r) for r in mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, 4, 4).collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == brute_force(rows, 10, 4, 80)


def test_repeated_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(1, [1.0], 0, ""), (1, [1.0], 0, ""), (2, [1.0], 0, ""), (3, [0.9], 1, ""), (3, [0.9], 1, "")], SCHEMA)
    assert sorted(tuple(r)[:4] for r in mine(rows, F.col("vec_id") == 1).collect()) == [(1, 2, 1, 3), (1, 2, 2, 3)]
    assert mine(rows.limit(0), F.lit(True)).count() == 0
    assert mine(rows, F.lit(False)).count() == 0


def test_blocks_meet_all_anchors_without_a_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(hard_negatives, "MAX_PARTS", 4)
    blocks = spark.range(9).select(F.col("id").cast("string").cast("binary").alias("ids"), F.lit(b"").alias("labels"), F.array(F.lit(b"")).alias("dimensions"))
    anchors = spark.range(20).select(F.col("id").alias("vec_id"), F.lit(0).alias("label"), F.array("id").alias("vector"), F.array(F.lit(0)).alias("spans"))
    met = hard_negatives.meetings(blocks, 9, anchors, 3)
    pairs = [(bytes(r.ids), a.vec_id) for r in met.collect() for a in r.anchors]
    assert len(pairs) == len(set(pairs)) == 9 * 20
    met.explain()
    assert "Broadcast" not in capsys.readouterr().out
