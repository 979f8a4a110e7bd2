"""Language, toxicity and quality on held-out rows, and the mix against its targets."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from staywise.llm import language_id, queries, site_quality, source_mix, toxicity
from tests.llm.conftest import ODD


def test_language_of_held_out_documents(spark, sf001):
    found = queries.run_language_id(spark, sf001).where("held_out").join(queries.table(spark, sf001, "documents"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_language_of_odd_rows(documents):
    rows = documents(ODD).withColumnRenamed("source", "text_has_letter2")
    languages, bits = language_id.fit(rows)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.with_language(rows, languages, bits).collect()}
    assert {i for i, (lang, _) in found.items() if lang == "und"} == {1, 2, 3, 7, 11}
    nothing = language_id.with_language(rows, *language_id.fit(rows.where("false"))).collect()
    assert {r.lang_pred for r in nothing} == {"und"} and len(nothing) == len(ODD)


def test_code_lengths_are_exact_and_tell_scripts_apart(documents):
    texts = {"he": "אב גד אב הו", "ru": "аб вг аб де", "ja": "日本語の本 日本"}
    languages, trees = language_id.fit(documents([(i, t, lang, "s", 0) for i, (lang, t) in enumerate(texts.items())]))
    for before in ("אב", "日本", "zz", "аб в"):
        context = int(language_id.contexts(before.encode())[-1]) << 8 & language_id.low(5)
        for tree in trees:
            assert np.exp2(-tree.bits(context + np.arange(256))).sum() == pytest.approx(1)
    found = language_id.with_language(documents([(1, "אב"), (2, "аб"), (3, "本")]), languages, trees).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "he", 2: "ru", 3: "ja"}


def test_hidden_words_are_restored_and_scored(spark, documents):
    """Texts made up for the test: one rude word marks the toxic half."""
    draw, rows, labels = random.Random(2), [], []
    for i in range(400):
        words = [draw.choice(["calm", "river", "stone", "early", "market", "window", "idle", "riot"]) for _ in range(30)]
        if i % 2:
            words[draw.randrange(30)] = "idiot"
        rows.append((i, " ".join(words)))
        labels.append((i, i % 2))
    rows.append((900, "жук"))  # without a label
    model = toxicity.fit(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert toxicity.triple_code("жук") in model["triples"][0]
    hidden = [(1, "calm 1d10t stone"), (2, "river i d i o t market"), (3, "an idiooooot!"), (4, "i.d.i.o.t"), (5, "calm river 2024"), (21, "an idiiot"), (22, "calm idio+ market"), (23, "i" + "d" * 60 + "iot"), *((i, t) for i, t in ODD if i and i > 5)]
    found = {r.doc_id: r.score for r in toxicity.with_toxicity(documents(hidden), model).collect()}
    assert {i for i, score in found.items() if score >= 0.5} == {1, 2, 3, 4, 21, 22, 23}
    assert toxicity.fit(documents(rows).where("false"), spark.createDataFrame(labels, "doc_id long, toxic int"))["weights"] == {}


def test_closing_signs_and_doubled_letters_are_read():
    """Rude words made up for the test, with signs for their last letters."""
    restorer = toxicity.Restorer((np.zeros(0, int), np.zeros(0, int)))
    for hidden, word in [("a$$", "ass"), ("@$$!", "ass"), ("shi+", "shit"), ("ass", "ass"), ("(idiot!", "idiot"), ("2024", "2024")]:
        assert word in restorer.words(hidden)


def test_quality_shrinks_small_sites(spark, sf001):
    found = queries.run_site_quality(spark, sf001).join(queries.table(spark, sf001, "labels"), "doc_id").where("held_out")
    assert found.where("predicted = quality").count() >= 0.85 * found.count()


def test_quality_of_odd_rows(spark, documents):
    rows = documents(ODD)
    weights = site_quality.fit(rows, spark.createDataFrame([], "doc_id long, quality int"))
    found = site_quality.with_quality(rows, weights, "source", "lang").collect()
    assert len(found) == len(ODD) and all(0 <= r.quality_score <= 1 for r in found)
    assert site_quality.with_quality(rows.where("false"), weights, "source", "lang").count() == 0


def test_mix_meets_its_targets(spark, documents):
    draw = random.Random(6)
    rows = [(i, "w " * min(4000, int(draw.paretovariate(1) * 20)), "en", draw.choice(["a", "b", "b", "b", "b", None]), 0) for i in range(900)]
    found = source_mix.with_copies(documents(rows)).toPandas()
    assert len(found) == 900 and found["mix_copies"].between(0, 2).all()
    total = found["mix_size"].sum()
    by_source = found.assign(taken=found["mix_size"] * found["mix_copies"]).groupby("source", dropna=False).agg({"mix_source_size": "first", "mix_target": "first", "taken": "sum"})
    assert abs(by_source["mix_target"].sum() - 1.5 * total) < 1e-6 * total
    assert (abs(by_source["taken"] - by_source["mix_target"]) <= 0.01 * by_source["mix_target"]).all()
    again = source_mix.with_copies(documents(rows).repartition(7)).toPandas()
    assert found.sort_values("doc_id")["mix_copies"].tolist() == again.sort_values("doc_id")["mix_copies"].tolist()


def test_mix_of_odd_and_no_rows(documents):
    found = source_mix.with_copies(documents(ODD)).collect()
    assert len(found) == len(ODD)
    assert {r.mix_copies for r in found if r.mix_size == 0} == {1}
    assert source_mix.with_copies(documents(ODD).where("false")).count() == 0


@pytest.mark.parametrize("keep", ["true", "false"])
def test_pipeline_stages_take_odd_rows(spark, documents, tmp_path, keep):
    docs = documents(ODD).where(keep)
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert (docs.count() > 0) == (keep == "true")


@pytest.mark.parametrize("name", ["text_has_letter", "n", "good", "evidence", "of_host", "unit_size", "unit_source", "row", "mix_size"])
def test_columns_of_any_name_are_kept(spark, documents, name):
    rows = documents([(1, "one two", "en", "a", 5), (2, "three four five", "fr", "b", 6)]).withColumn(name, F.col("n_chars"))
    found = {
        "language": language_id.with_language(rows, *language_id.fit(rows)),
        "quality": site_quality.with_quality(rows, np.zeros(site_quality.MEASURES), "source", "lang"),
        "mix": source_mix.mixed(rows, share=1.0, weights=(1, 1)),
    }
    if name not in source_mix.ADDED:
        found["copies"] = source_mix.with_copies(rows)
    for label, df in found.items():
        assert df.columns.count(name) == 1, label
        assert {tuple(r) for r in df.select("doc_id", name).collect()} <= {(1, 5), (2, 6)}, label


def test_added_columns_are_replaced(documents):
    rows = documents([(1, "one two", "en", "a", 5)]).withColumns({c: F.lit(-9) for c in (*source_mix.ADDED, *site_quality.ADDED, "lang_pred", "score")})
    for df in (source_mix.with_copies(rows), site_quality.with_quality(rows, np.zeros(site_quality.MEASURES), "source", "lang"), language_id.with_language(rows, *language_id.fit(rows))):
        assert len(set(df.columns)) == len(df.columns)
    assert source_mix.with_copies(rows).first()["mix_target"] == 3
