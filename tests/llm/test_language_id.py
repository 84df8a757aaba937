"""Language identification: held-out accuracy and odd rows."""

import os

from pyspark.sql import functions as F

from shoplens.llm import language_id as li
from tests.llm.rows import documents

# Made-up sentences in two languages.
ENGLISH = ["the house and the garden are with the other people", "this is what they have found there", "when the weather was good they went out"]
GERMAN = ["das haus und der garten sind nicht schön", "ich möchte heute über die straße gehen", "wir haben gestern keine zeit gehabt und schliefen"]


def labelled(spark):
    rows = [(i, ENGLISH[i % 3], "en", "a") for i in range(30)] + [(100 + i, GERMAN[i % 3], "de", "a") for i in range(30)]
    return documents(spark, rows, "lang_pred")


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = li.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    row = found.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).first()
    assert row["n"] > 100 and row["right"] > 0.98


def test_odd_texts_have_defined_results(spark):
    model = li.train(labelled(spark))
    odd = [None, "", "12 34 !!", "Das ist der Garten", "the people " * 200_000, "the"]
    names, scores = li.score_texts(model, [t or "" for t in odd])
    assert names == ["und", "und", "und", "de", "en", "en"]
    assert scores[:3].tolist() == [0, 0, 0] and all(0 < s <= 1 for s in scores[3:])


def test_long_texts_count_every_ngram_once():
    text = li.letter_runs("ab cd " * 200_000)
    whole = sum(len(text) - n + 1 for n in li.NGRAM_SIZES)
    seen = 0
    for codes, _, starts, ends in li._slices([text]):
        for n in li.NGRAM_SIZES:
            first, stop = li._counted_range(starts, ends, n, len(codes) - n + 1)
            seen += int((stop - first).sum())
    assert seen == whole


def test_rejects_only_what_is_in_no_known_language(spark):
    rows = [(1001, ENGLISH[0], None, None), (2, None, "en", "a"), (3, "???", None, "a"), (4, "知識共有財産", None, "a"), (5, GERMAN[1], "de", "a")]
    docs = labelled(spark).union(documents(spark, rows))
    kept = li.keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == set(ENGLISH + GERMAN)
    assert kept.where("doc_id = 1001").first().lang == "en"


def test_tables_without_rows_or_labels(spark):
    empty = documents(spark, [])
    assert li.identify_languages(empty).count() == 0 and li.keep_known_languages(empty).count() == 0
    unlabelled = documents(spark, [(1, "some words", None, None), (2, "...", None, None)])
    assert [r.doc_id for r in li.keep_known_languages(unlabelled).collect()] == [1]
    assert {r.lang_pred for r in li.identify_languages(unlabelled).collect()} == {"und"}


def test_signs_that_are_no_letters_have_no_language(spark):
    names, scores = li.score_texts(li.train(labelled(spark)), ["½ ①", "²", "½ the garden"])
    assert names == ["und", "und", "en"] and scores[:2].tolist() == [0, 0]
