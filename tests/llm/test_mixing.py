from collections import Counter
from fractions import Fraction

import pytest

from sellerflow.llm import mixing
from sellerflow.llm.mixing import mix, schedule


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1}, {"a": 0.5, "b": 0.3, "c": 0.2}, {str(k): 1 + k * k for k in range(23)}, {"x": 1e6, "y": 1, "z": 3}, {str(k): 1 + k % 7 for k in range(400)}])
def test_schedule_stays_within_a_block_of_the_weights(weights):
    dealt = schedule({name: 9 if len(weights) > 3 else 3000 if weight >= 1e3 else 2 for name, weight in weights.items()}, weights)
    slots = {slot: name for name, found in dealt.items() for slot in found}
    assert sorted(slots) == list(range(sum(map(len, dealt.values())))) and len(slots) > 3
    total, so_far = sum(map(Fraction, weights.values())), Counter()
    for t in range(len(slots)):
        so_far[slots[t]] += 1
        assert all(abs(so_far[name] - (t + 1) * Fraction(weight) / total) < 1 + 1e-6 for name, weight in weights.items())


def test_every_document_is_mixed_and_shares_hold(spark):
    rows = [(i, "big" if i % 3 else ("mid" if i % 2 else None), "x") for i in range(1800)]
    found = mix(spark.createDataFrame(rows, "doc_id long, source string, copy string"), {"big": 2, "mid": 1, "": 1}, block=4).orderBy("place").collect()
    assert {r.doc_id for r in found} == set(range(1800)) and [r.place for r in found] == list(range(len(found)))
    assert {(r.doc_id, r.copy) for r in found if r.copy == 0} == {(i, 0) for i in range(1800)}
    shares = Counter()
    for n, row in enumerate(found, 1):
        shares[row.source] += 1
        assert abs(shares["big"] - n / 2) <= 8 and abs(shares[None] - n / 4) <= 8


def test_thousands_of_small_sources_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 6000)
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id < 5000, string(id), 'large') as source")
    weights = {"large": 5000.0} | {str(k): 0.2 for k in range(5000)}
    found = mix(docs, weights, block=2)
    assert found.select("doc_id").distinct().count() == 60_000
    large = [r.large for r in found.selectExpr("place div 1000 as part", "int(source = 'large') as one").groupBy("part").sum("one").toDF("part", "large").sort("part").collect()]
    assert all(abs(sum(large[:k]) - k * 1000 * 5 / 6) <= 20 for k in range(1, len(large)))


def test_repeated_rows_empty_table_and_missing_weight(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, source string")
    assert Counter((r.doc_id, r.copy) for r in mix(docs).collect() if r.copy == 0) == {(1, 0): 2, (None, 0): 1}
    assert mix(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="'b'"):
        mix(docs, {"a": 1})
