from pyspark.sql import functions as F

from sellerflow.llm.languages import identify
from sellerflow.llm.text import read_documents


def test_accuracy_on_documents_held_out(spark, sf_dir):
    docs = read_documents(spark, sf_dir)
    fitted, held = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1 and n_chars > 40")
    pages = held.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.concat(F.lit("<p>"), "text").alias("html"))
    found = identify(pages, fitted).join(held.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("truth")), "page_id")
    assert found.where("lang = truth").count() > 0.97 * held.count()


def test_other_evidence_decides_pages_without_text(spark, sf_dir):
    docs = read_documents(spark, sf_dir)
    text = {r.lang: r.text for r in docs.where("n_chars between 1000 and 3000").groupBy("lang").agg(F.first("text").alias("text")).collect()}
    page = lambda i, lang, site, body: (i, f"https://{site}/{lang}/{i}", f"<html lang='{lang}'><script>var x</script><p>{body}</p></html>", "x")
    rows = [page(i, lang, f"www.{lang}site.example", text[lang]) for k, lang in enumerate(text) for i in range(100 * k, 100 * k + 20)]
    rows += [page(1000 + k, lang, "new.example", "") for k, lang in enumerate(text)]
    rows += [(2000 + k, f"https://www.{lang}site.example", None, "x") for k, lang in enumerate(text)] + [(3000, None, None, None), rows[0]]
    found = identify(spark.createDataFrame(rows, "page_id long, url string, html string, lang string"), docs).collect()
    assert len(found) == len(rows)
    answers = {r.page_id: r.lang for r in found}
    for k, lang in enumerate(text):
        assert {answers[100 * k], answers[1000 + k], answers[2000 + k]} == {lang}


def test_a_language_with_a_single_text_among_thousands(spark):
    # Sentences made up for this test; the English ones differ by a number.
    english = "The quick brown fox jumps over the lazy dog and then the other thing happens in the house number {}"
    czech = "Příliš žluťoučký kůň úpěl ďábelské ódy a potom šel domů přes celé město, kde už nikdo nebyl"
    texts = spark.range(12_000).selectExpr("'en' as lang", f"replace('{english}', '{{}}', string(id)) as text")
    labelled = texts.union(spark.createDataFrame([("cs", czech)] * 3, "lang string, text string"))
    pages = spark.createDataFrame([(1, None, "<p>Potom šel kůň přes město domů, kde nikdo nebyl"), (2, None, "<p>and then the dog jumps over the house"),
                                   (3, None, "<p>" + "the other thing happens " * 100_000)], "page_id long, url string, html string")
    assert {r.page_id: r.lang for r in identify(pages, labelled).collect()} == {1: "cs", 2: "en", 3: "en"}


def test_equally_likely_languages(spark):
    labelled = spark.createDataFrame([("b", "same text"), ("a", "same text")], "lang string, text string")
    assert [r.lang for r in identify(spark.createDataFrame([(1, None, "same")], "page_id long, url string, html string"), labelled).collect()] == ["a"]


def test_empty_tables(spark, documents):
    pages = spark.createDataFrame([(1, "https://a.example", "x")], "page_id long, url string, html string")
    assert identify(pages.limit(0), documents([(1, "some text")])).count() == 0
    assert [r.lang for r in identify(pages, documents([(1, None)])).collect()] == [None]
