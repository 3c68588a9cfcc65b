import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import language
from gaugeflow.llm.language import Machine, _vote, document_languages, fit, with_language
from gaugeflow.llm.quality import good_documents, learned, quality_scores, scored


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = quality_scores(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert found.where("score is null or score < 0 or score > 1").isEmpty()
    known = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right = known.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share"))
    assert all(r.share > 0.95 for r in right.collect())


def test_held_out_language(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    known = document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    right = known.groupBy("lang").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")).alias("share"))
    assert all(r.share > 0.97 for r in right.collect())


@pytest.mark.parametrize("some", [True, False])
def test_odd_texts(spark, some):
    """The texts are made up for the test."""
    rows = [(i, f"{'der die und ' if i % 2 else 'the and of '}{i}", "de" if i % 2 else "en") for i in range(40 * some)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    odd = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "", 5), (3, "12 !", 5), (4, "THE AND OF " * 30_000, 5)], "doc_id bigint, text string, score int")
    found = with_language(odd, fit(texts.select("text", "lang")), ["doc_id", "score"]).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "und"), (1, "und"), (2, "und"), (3, "und"), (4, "en" if some else "und")]
    labels = texts.select("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id") % 2).alias("quality"))
    model = learned(texts, labels)
    assert all(0 <= r.score <= 1 for r in scored(odd, model, ["doc_id"]).collect())
    assert good_documents(odd, labels, 0.0).exceptAll(odd).isEmpty()


def test_copies_of_a_text_count_once(spark, monkeypatch):
    """The texts are made up for the test."""
    sizes, machine = [], language._machine
    monkeypatch.setattr(language, "_machine", lambda x, *rest: sizes.append(len(x)) or machine(x, *rest))
    texts = spark.range(80_000).select(F.concat(F.lit("text "), F.col("id") % 16).alias("text"), F.concat(F.lit("l"), F.col("id") % 8).alias("lang"))
    assert fit(texts).languages == [f"l{i}" for i in range(8)]
    assert max(sizes) <= 16


def test_certainty_is_the_mean_of_all_votes():
    """Three close votes for the same label, made up for the test."""
    for chance in (0.6, 0.7, 0.95):
        slope = np.log(chance / (1 - chance))
        machines = [Machine(0, other, np.array([0.0, 1.0]), slope) for other in (1, 2, 3)]
        machines += [Machine(a, b, np.array([0.0, 1.0]), 0.0) for a, b in ((1, 2), (1, 3), (2, 3))]
        label, sure = _vote(np.zeros((2, 1)), [0, 1, 2, 3], machines)
        assert label.tolist() == [0, 0] and np.allclose(sure, chance)
