"""Counts of every prefix against encoding each prefix on its own."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railcast.llm import token_counts as tc

# Made-up pieces that the tokenizer's rules for words and blanks treat differently.
PIECES = ["a", " ", "  ", "\n", "\n\n", "\t", "'re", "'l", "'ll", "ing", " the", "é", "日本", "😀", "12", "²", "½", "Ⅷ", "_", "====", "\x1c",
          " ", "　", "՘", "aaaa", "don't", "<|endoftext|>", "<|end", "|>", "."]


def library():
    return Tokenizer.from_file(tc.tokenizer_file())


def test_every_prefix_counts_as_the_library_encodes_it():
    with open(tc.tokenizer_file(), encoding="utf-8") as f:
        counter, plain = tc.TokenCounter(f.read()), library()

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=4)), max_size=10).map("".join))
    def check(text):
        expected = [len(plain.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == expected

    check()


def test_counts_answer_truncation_and_budgets(spark):
    long = "Trains run late, again and again. " * 400
    docs = spark.createDataFrame([(1, long, "x"), (2, None, "x"), (2, None, "x"), (3, "", "x"), (None, "Ça va ?", "x")], "doc_id bigint, text string, n_tokens string")
    rows = tc.count_tokens(docs, tc.tokenizer_file(), limit=100, with_prefixes=True).withColumns(
        {"ten": tc.tokens_before(F.col("prefix_tokens"), F.lit(10)), "fits": tc.longest_fit(F.col("prefix_tokens"), 100)}
    ).collect()
    plain = library()
    assert [r.doc_id for r in rows].count(2) == 2
    for row in rows:
        text = {1: long, None: "Ça va ?"}.get(row.doc_id, "")
        assert row.n_tokens == len(plain.encode(text).ids) and row.n_bytes == len(text.encode())
        assert row.fit_chars == row.fits and len(row.prefix_tokens) == len(text) + 1
        assert row.ten == (len(plain.encode(text[:10]).ids) if len(text) >= 10 else None)
        assert len(plain.encode(text[: row.fit_chars]).ids) <= 100
    assert tc.count_tokens(docs.limit(0), tc.tokenizer_file()).count() == 0


def test_documents_of_the_small_table(spark, data_root):
    counted = {r.doc_id: r for r in tc.token_counts(spark, os.path.join(data_root, "sf0.001")).collect()}
    plain = library()
    for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect():
        size = len(plain.encode(row.text or "", add_special_tokens=False).ids)
        assert (counted[row.doc_id].n_tokens, counted[row.doc_id].over_limit) == (size, size > 512)
