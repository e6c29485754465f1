"""Token counts by pre-token equal those of the tokenizer run over whole texts."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from ledgerline.llm import token_counts

#: Made-up texts with everything that could move a cut: runs of white space, added tokens, no blanks at all.
ODD = [None, "", " ", "  ", "\n \n", "a  b", "a   b", " a\n b", "a \n b", "it's we'll", "x<|endoftext|>y", "<|endoftext|>", "a <|endoftext|> b",
       "　 a", "a   b", "\t a\t\tb ", "中文没有空格的长句子" * 30, "0123456789" * 40, "é ü ß 😀 😀😀", "a" * 5000, "\r\n \r\n", "a\u0085 b", "a \x1c b",
       "-" * 60 + "<|endoftext|>" + "-" * 60, "end "]


def _expected(texts):
    tokenizer = Tokenizer.from_file(token_counts.vocabulary_file())
    return [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]


def test_counts_equal_the_tokenizers(spark):
    random.seed(5)
    letters = ["a", "b ", " ", "  ", "\n", "é", "'s", "!", "12", "\t", "<|endoftext|>", "the ", "中"]
    texts = ODD + ["".join(random.choices(letters, k=random.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    for common in (0, 20, token_counts.COMMON):
        rows = token_counts.count_tokens(docs, common=common).orderBy("doc_id").collect()
        assert [r["n_tokens"] for r in rows] == _expected(texts)
        assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]


def test_repeated_rows_and_null_ids_each_have_a_row(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in token_counts.count_tokens(docs).fillna(-1).collect()) == [(-1, 7, 2), (-1, 7, 2), (3, 0, 0)]
    assert token_counts.count_tokens(docs.limit(0)).collect() == []


def test_commonest_stays_within_its_bound(spark):
    pieces = spark.createDataFrame([(f"w{i}", i % 9 + 1, 1) for i in range(90)], "part string, uses long, tokens int")
    assert len(token_counts.commonest(pieces, 25)) == 20
    assert token_counts.commonest(pieces, 5) == {}


def test_corpus_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = token_counts.count_tokens(docs).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == dict(zip(texts, _expected(texts.values())))
