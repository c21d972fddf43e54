import random

import xxhash
from pyspark.sql import functions as F

from sellerflow.llm import simhash
from sellerflow.llm.simhash import link_fingerprints, near_duplicates, one_of_each_group
from sellerflow.llm.text import stored


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest reachable id of each (id, fingerprint), by comparing all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, x in prints:
            for j, y in prints:
                if (x ^ y).bit_count() <= 2 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_against_all_pairs(documents):
    rng = random.Random(2)
    words = "One two Three four É five six".split()
    base = [rng.choices(words, k=rng.randint(0, 60)) for _ in range(25)]
    texts = [" ".join([*rng.choice(base), *rng.choices(words, k=rng.randint(0, 1))]) for _ in range(120)]
    rows = list(enumerate([*texts, None, "", "\n", "two", "One TWO", "x " * 70000]))
    expected = [(i, plain_fingerprint(text)) for i, text in rows]
    found = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.bits % 2**64 for r in found} == dict(expected)
    assert {r.doc_id: r.component_id for r in found} == groups(expected)


def test_links_of_random_bits(spark):
    rng = random.Random(3)
    bits = {0, -1, -(1 << 63)}
    for _ in range(60):
        x = rng.getrandbits(64)
        bits |= {x ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (0, 1, 2, 3)}
    bits = sorted(x % 2**64 for x in bits)
    frame = spark.createDataFrame([(i, x - 2**64 if x >= 2**63 else x) for i, x in enumerate(bits)], "node long, bits long")
    found = {tuple(r) for r in link_fingerprints(frame).select(F.least("a", "b"), F.greatest("a", "b")).collect()}
    assert found == {(i, j) for i, x in enumerate(bits) for j, y in enumerate(bits) if i < j and (x ^ y).bit_count() <= 2}


def test_cells_with_one_visitor_are_not_joined(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(simhash, "stored", lambda frame, job: kept.append(frame) or stored(frame, job))
    # The first two differ in one bit; the third is far from both, and so is one without a fingerprint.
    frame = spark.createDataFrame([(1, 0), (2, 1), (3, -1), (4, None)], "node long, bits long")
    assert {tuple(r) for r in link_fingerprints(frame).collect()} == {(1, 2)}
    assert kept[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r.node for r in kept[0].collect()} == {1, 2}


def test_cells_of_a_small_table_are_not_broadcast(spark, capsys):
    link_fingerprints(spark.range(1000).select(F.col("id").alias("node"), F.xxhash64("id").alias("bits"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_links_are_broadcast(documents, capsys):
    one_of_each_group(documents([(i, f"text {i}") for i in range(50)])).explain()
    plan = capsys.readouterr().out
    # Fingerprints meet their groups, rows their fingerprints, and documents the heads of groups.
    assert plan.count("SortMergeJoin") == 3


def test_repeated_rows_null_ids_and_empty_table(documents):
    rows = near_duplicates(documents([(4, "a b c"), (4, "a b c"), (None, "a b c"), (None, "q r s t u v")])).collect()
    assert sorted(str(r.component_id) for r in rows) == ["4", "4", "4", "None"]
    assert near_duplicates(documents([(4, "a")]).limit(0)).count() == 0


def test_unrelated_texts_with_one_id_or_none_stay_apart(documents):
    words = [[f"{x}{k}" for k in range(200)] for x in "abcd"]
    texts = [" ".join(x) for x in words]
    docs = documents([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[0]), (None, texts[1])])
    assert sorted((r.doc_id or 0, r.text[0]) for r in one_of_each_group(docs).collect()) == [(0, "b"), (7, "c"), (7, "d"), (8, "a")]
