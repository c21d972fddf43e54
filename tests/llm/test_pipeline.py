import corpus_pipeline
from sellerflow.llm.text import read_documents


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = read_documents(spark, small_dir)
    columns, seen = docs.columns, [docs.select("doc_id").distinct().count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "stage")
        assert docs.columns[:len(columns)] == columns
        seen.append(docs.select("doc_id").distinct().count())
    assert seen == sorted(seen, reverse=True) and seen[-1] > 0.4 * seen[0] and seen[3] == seen[4]
    # Many files, whose order isn't that of the mixture.
    pieces = corpus_pipeline.STAGES[-1][1](spark, corpus_pipeline.stored(docs.repartition(7), "stage"), small_dir).collect()
    assert len({r.doc_id for r in pieces}) == seen[-1]
    assert {r.place for r in pieces} == set(range(docs.count()))
    places = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append(r.place)
    # Sequences are filled some tens at a time; beyond that they follow the mixture.
    far = [(a, b) for a in places for b in places if b - a >= 70]
    assert far and all(max(places[a]) <= min(places[b]) for a, b in far)


def test_stages_take_odd_rows(spark, documents):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents([(1, text), (1, text), (None, text), (2, None), (None, text + " more"), (3, "")]).select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
    assert docs.count() > 0
