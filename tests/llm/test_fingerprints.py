import random

import xxhash
from pyspark.sql import functions as F

from sellerflow.llm.fingerprints import add_sketches, containment, merged, printed


def test_containment_of_unequal_texts(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = []
    for i in range(60):
        short = [word() for _ in range(400)]
        part = rng.randint(0, 400)
        rows.append((i, " ".join(short), " ".join([*short[:part], *(word() for _ in range(8000))]), part / 400))
    frame = spark.createDataFrame(rows, "id long, a string, b string, truth double")
    found = add_sketches(frame, {"a": "x", "b": "y"}).withColumn("near", containment("x", "y")).collect()
    assert sum(abs(r.near - r.truth) for r in found) / len(found) < 0.05
    assert max(abs(r.near - r.truth) for r in found) < 0.25


def plain_shingles(text, size=5):
    words = (text or "").encode().split()
    return {xxhash.xxh64_intdigest(b" ".join(words[k:k + size])) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_against_plain_sets(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefghij", k=n)) for n in (0, 1, 3, 6, 7, 8, 9, 12, 30, 400)]
    frame = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    found = add_sketches(frame.selectExpr("a as text", "a", "b"), {"a": "x", "b": "y"}, compare={"near": ("a", "b")}).withColumn("z", merged("x", "y"))
    kept = lambda hashes: {h for h in hashes if h < 2**62}
    unsigned = lambda sketched: {x % 2**64 for x in sketched}
    for r, (a, b) in zip(found.collect(), ((a, b) for a in texts for b in texts)):
        p, q = plain_shingles(a), plain_shingles(b)
        assert unsigned(r.x) == kept(p) and unsigned(r.y) == kept(q) and unsigned(r.z) == kept(p | q)
        p, q = (kept(p), kept(q)) if kept(p) and kept(q) else (p, q)
        assert r.near == (len(p & q) / min(len(p), len(q)) if p and q else float(p == q))


def test_long_texts_contain_their_parts(spark):
    rng = random.Random(8)
    rows = []
    for n in range(1, 200):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
        rows.append((" ".join(words[300:304 + n]), " ".join(words)))
    found = add_sketches(spark.createDataFrame(rows, "a string, b string"), {"a": "x", "b": "y"}, compare={"near": ("a", "b")})
    assert {r.near for r in found.select("near").collect()} == {1.0}


def test_odd_texts(spark):
    frame = spark.createDataFrame([(None, "x"), ("", "x"), ("a b", "x"), ("a\n b", "x"), ("w " * 50000, "x")], "text string, print string")
    rows = add_sketches(frame, {"text": "print"}).select(printed("print").alias("p"), containment("print", F.array().cast("array<long>")).alias("c")).collect()
    assert [r.p for r in rows[:2]] == ["", ""] and rows[2].p == rows[3].p and {len(r.p) for r in rows} <= {0, 16}
    assert all(r.c == (r.p == "") for r in rows)
    assert add_sketches(frame.limit(0), {"text": "print"}).count() == 0
