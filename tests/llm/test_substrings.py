import random

import pytest

from sellerflow.llm import substrings
from sellerflow.llm.substrings import remove_repeated_passages


def brute_force(rows, size):
    """Removed word places per row, straight from the definition."""
    places = {}
    split = [(i, (text or "").encode().split()) for i, text in rows]
    for i, words in split:
        for start in range(len(words) - size + 1):
            key = tuple(words[start:start + size])
            places[key] = min(places.get(key, (i, start)), (i, start))
    out = {}
    for i, words in split:
        gone = set()
        for start in range(len(words) - size + 1):
            if places[tuple(words[start:start + size])] < (i, start):
                gone |= set(range(start, start + size))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("fan, parts", [(256, 1), (256, 7), (2, 7), (3, 9)])
def test_against_brute_force(documents, monkeypatch, fan, parts):
    monkeypatch.setattr(substrings, "FAN", fan)
    monkeypatch.setattr(substrings, "block_count", lambda *_: parts)
    rng = random.Random(5)
    passages = [" ".join(rng.choices("a b c é ß x".split(" "), k=rng.randint(3, 12))) for _ in range(12)]
    rows = [(i, rng.choice(" \n\t").join(rng.choices(passages, k=rng.randint(0, 9)))) for i in range(150)]
    rows += [(150, None), (151, ""), (152, " \n "), (153, rows[3][1]), (154, "x " * 3000)]
    rng.shuffle(rows)
    expected = brute_force(rows, 6)
    found = {r.doc_id: (r.n_words, r.n_removed, " ".join(r.text.encode().decode().split(" ")).strip()) for r in
             remove_repeated_passages(documents(rows).repartition(3), window=6).collect()}
    assert {i: x[:2] for i, x in found.items()} == {i: x[:2] for i, x in expected.items()}
    assert all(b" ".join(found[i][2].encode().split()).decode() == expected[i][2] for i in expected)


def test_repeated_rows_null_ids_and_empty_table(documents):
    text = "one two three four five"
    rows = remove_repeated_passages(documents([(1, text), (1, text), (None, text), (2, text + "  six\n")]), window=3).collect()
    assert sorted(((r.doc_id or 0), r.n_removed) for r in rows) == [(0, 0), (1, 5), (1, 5), (2, 5)]
    assert [r.text for r in rows if r.doc_id == 2] == ["six\n"]
    assert remove_repeated_passages(documents([(1, text)]).limit(0)).count() == 0


def test_a_shared_passage_is_sent_to_its_hash_once_a_block():
    import numpy as np

    passage = np.arange(30, dtype=np.uint64)
    hashed, later = substrings._sent(list(range(5000)), [passage] * 5000, 20, 4, 1)
    places = lambda batch: sum(len(substrings._unpack([x], np.int64)) for x in batch.column("docs").to_pylist())
    assert (places(hashed), places(later)) == (11, 11 * 4999) and set(later.column("part").to_pylist()) == {4, 5, 6, 7}
