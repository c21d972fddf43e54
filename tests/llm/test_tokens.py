import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerflow.llm.packing import differencing, pack_documents
from sellerflow.llm.text import read_documents
from sellerflow.llm.token_counts import count_tokens
from sellerflow.llm.tokenizers import tokenizer_path

PATH = tokenizer_path("word_bpe_49k.json")
ODD = [None, "", " \n", "It's <|endoftext|> we'll<|startoftext|>x", "ä ̈b c d\x85e", "ΑΣ 1234 ½ ok\x0bdone\x0c!", "z" * 5000, "é " * 300]


def ids(texts):
    return [x.ids for x in Tokenizer.from_file(PATH).encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_counts_are_the_tokenizers(spark, documents, small_dir):
    rows = list(enumerate([*ODD, *(r.text for r in read_documents(spark, small_dir).collect())]))
    expected = {i: (len((text or "").encode()), len(x)) for (i, text), x in zip(rows, ids([text for _, text in rows]))}
    for frequent in (0, 50, 10**6):
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(rows), PATH, frequent=frequent).collect()}
        assert found == expected


def test_repeated_rows_and_empty_table(documents):
    found = count_tokens(documents([(1, "a b"), (1, "a b"), (1, None), (None, "a")]), PATH).collect()
    assert sorted(r.n_tokens for r in found) == [0, 1, 2]
    assert count_tokens(documents([(1, "a")]).limit(0), PATH).count() == 0


def test_packing_returns_every_id_once(spark, documents, small_dir):
    rows = list(enumerate([*ODD, *(r.text for r in read_documents(spark, small_dir).collect())]))
    pieces = pack_documents(documents(rows).repartition(2), PATH, capacity=512).withColumn("crc", F.crc32("ids")).collect()
    documents_ids, windows = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        found = np.frombuffer(p.ids, "<u4").tolist()
        assert len(found) == p.length and p.crc == zlib.crc32(p.ids) and p.start == len(documents_ids.setdefault(p.doc_id, []))
        documents_ids[p.doc_id] += found
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length, p.doc_tokens))
    assert documents_ids == {i: [*x, 2] for (i, _), x in zip(rows, ids([text for _, text in rows]))}
    used = 0
    for held in windows.values():
        at = 0
        for offset, length, _ in sorted(held):
            assert offset == at
            at += length
        assert at <= 512
        used += at
    assert used > 0.95 * 512 * len(windows)
    assert pack_documents(documents([(1, "a")]).limit(0), PATH).count() == 0


def test_differencing_balances_windows():
    rng = random.Random(4)
    lengths = [rng.randint(1, 400) for _ in range(300)]
    loads = np.bincount(differencing(lengths, 20), weights=lengths)
    assert len(loads) == 20 and loads.max() - loads.min() <= 20
