"""The corpus pipeline from end to end."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import documents, odd_texts


def test_stages_hand_on_documents(spark, tmp_path):
    # Columns that bear names which the stages use themselves.
    docs = documents(spark, odd_texts()).withColumns({
        name: F.lit(1) for name in ("marks", "n_dropped", "id_of_dropped", "lang_pred", "id_of_found", "row")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert set(range(10, 40)) <= kept and not kept & set(range(50, 55))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_documents_stay_when_no_language_is_known(spark, tmp_path):
    docs = documents(spark, ["A clean text", "漢字", "12 !", "", None]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_missing_languages_are_filled_in(spark, tmp_path):
    texts = ["the old house by the river", "das alte Haus an dem Fluss", "by the old river", "an dem alten Fluss", "12"]
    langs = F.array(*[F.lit(x) for x in ("en", "de", None, None, None)])
    docs = documents(spark, texts).withColumn("lang", F.get(langs, F.col("doc_id").cast("int")))
    found = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert {r["doc_id"]: r["lang"] for r in found.collect()} == {0: "en", 1: "de", 2: "en", 3: "de"}


def test_wrong_languages_are_set_right_and_packed_apart(spark, tmp_path):
    # Made up for the test: the last two documents state the other's language.
    draw = random.Random(3)
    english, german = ("the old house stands by a river near green woods and hills".split(),
                       "das alte Haus steht an einem Fluss nahe den dunklen Bergen und Feldern".split())
    texts = [" ".join(draw.choices(words, k=900)) for words in [english] * 5 + [german] * 5 + [german, english]]
    langs = F.array(*[F.lit(x) for x in ["en"] * 5 + ["de"] * 5 + ["en", "de"]])
    docs = documents(spark, texts).withColumn("lang", F.get(langs, F.col("doc_id").cast("int")))
    found = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    expected = {i: "en" if i < 5 or i == 11 else "de" for i in range(12)}
    assert {r["doc_id"]: r["lang"] for r in found.collect()} == expected
    packed = corpus_pipeline.pack_sequences(spark, found, str(tmp_path)).collect()
    assert {r["doc_id"]: r["lang"] for r in packed} == expected
    assert len({r["sequence_id"] for r in packed}) == len({(r["sequence_id"], r["lang"]) for r in packed})
