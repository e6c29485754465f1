"""The chain from documents to packed sequences, stage by stage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import toxicity
from ledgerline.llm.tables import DOCUMENTS, stored

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnop", k=6)) for i in range(3000)]


def _text(seed: int, count: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts made up for the test: 40 plain, 40 with an invented insult, copies, a passage that two share, and odd rows."""
    passage = _text(999, 80)
    texts = {i: _text(i) for i in range(40)} | {100 + i: f"{_text(100 + i, 60)}. You are a zorblat, you zorblat! {_text(200 + i, 60)}" for i in range(40)}
    texts |= {300: texts[3], 301: texts[3], 310: f"{_text(310)} {passage} {_text(311)}", 311: f"{_text(312)} {passage} {_text(313)}"}
    texts |= {400: None, 401: "", 402: "ünï \U0001F600"}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, None if i == 402 else "en", None if i == 401 else f"s{i % 2}", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def test_every_stage_takes_effect(spark, corpus):
    folder, texts, passage = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean, unique, cut, mixed = kept
    assert clean.keys() == {i for i in texts if not 100 <= i < 200}
    assert unique.keys() == clean.keys() - {300, 301, 401}  # one of each group of copies; null and empty texts are copies
    assert sum(passage in (text or "") for text in unique.values()) == 2 and sum(passage in (text or "") for text in cut.values()) == 1
    assert mixed.keys() <= cut.keys() and all(mixed[i] == cut[i] for i in mixed)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in pieces} == mixed.keys()


def test_a_passage_stays_once_among_many_quotes(spark):
    """Two copies of each passage, made up for the test, among forty texts that quote a part of it."""
    held, rows = [_text(5000 + i, 55) for i in range(12)], []
    for i, passage in enumerate(held):
        for j in range(42):
            part = passage if j < 2 else " ".join(passage.split()[j % 14:j % 14 + 41])
            rows.append((len(rows), f"{_text(6000 + 50 * i + j, 30)} {part} {_text(7000 + 50 * i + j, 30)}", "en", "s", 0))
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, DOCUMENTS), "").select("text").collect()
    assert [sum(passage in r.text for r in cut) for passage in held] == [1] * 12


def test_an_insult_is_learned_among_many_other_telling_words(spark):
    """Six toxic texts, made up for the test, share thousands of words; five others have only an invented insult in common."""
    crowd = " ".join("".join(random.Random(i).choices("abcdefghijklmnop", k=9)) for i in range(1500))
    texts = [f"{i} {crowd}" for i in range(6)] + [f"{i} zorblat" for i in range(5)] + [f"{i} quite usual" for i in range(60)]
    docs = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in enumerate(texts)], DOCUMENTS)
    labels = spark.createDataFrame([(i, 1, int(i < 11)) for i in range(len(texts))], "doc_id long, quality int, toxic int")
    assert any("zorblat".startswith(term) for term in toxicity.fit(docs, labels, F.lit(True)).terms)


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
