"""Held-out accuracy of the learnt operators, and their defined results for odd rows."""

from __future__ import annotations

from zoneflow.llm.language import LanguageModel, fit_languages, identify_languages
from zoneflow.llm.mixing import fit_exponent, mix_sources
from zoneflow.llm.queries import quality_scores


def test_language_of_unseen_words(spark):
    rows = [(i, t, lang) for i in range(5) for t, lang in (("the thing with the other", "en"), ("der schnelle und die schule", "de"), ("x", None))]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "thother the"), (2, "Schulle"), (3, None), (4, "12 !"), (None, "und")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", None: "de"}
    assert identify_languages(docs, LanguageModel((), {}, {})).where("lang_pred <> 'und'").count() == 0


def test_number_signs_are_no_letters(spark):
    model = fit_languages(spark.createDataFrame([(i, "one two", "en") for i in range(5)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "\u00bd \u00b2"), (2, "\u2167 _ 7"), (3, "\u00bd one")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()} == {1: "und", 2: "und", 3: "en"}


def test_rare_language_is_learnt(spark):
    common = spark.range(20_000).selectExpr("id AS doc_id", "concat('the word number', char(97 + id % 26), char(97 + id % 17), ' of many') AS text", "'en' AS lang")
    rare = spark.createDataFrame([(-1, "ein seltenes wort"), (-2, "noch ein wort")], "doc_id long, text string").selectExpr("*", "'de' AS lang")
    model = fit_languages(common.unionByName(rare), max_rows=1000, max_words=100)
    docs = spark.createDataFrame([(1, "ein wort"), (2, "the word of many"), (3, "seltene worte")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()} == {1: "de", 2: "en", 3: "de"}


def test_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0]
    assert held > 0.95


def test_mixing_keeps_all_and_repeats_small_sources(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "CASE WHEN id < 3000 THEN 'big' WHEN id < 3900 THEN 'small' END AS source", "'a b c' AS text", "0 AS block")
    mixed = mix_sources(docs, max_repeats=2.0, block_tokens=500)
    assert mixed.select("doc_id").distinct().count() == 4000
    uses = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert uses["big"] == 3000 and 195 <= uses[None] <= 200 and 900 < uses["small"] < 1800
    assert mix_sources(docs.where("false")).count() == 0


def test_entropy_target(spark):
    sources = spark.createDataFrame([(900,), (100,)], "tokens long")
    assert fit_exponent(sources, min_entropy=0.0) > 0.999
    assert fit_exponent(sources, min_entropy=0.7) == 0.0
    assert 0.3 < fit_exponent(sources, min_entropy=0.6) < 0.6
