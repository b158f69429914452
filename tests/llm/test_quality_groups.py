"""Which documents of small and large groups the quality rules keep."""

import random

import pytest

from railcast.llm import quality


@pytest.mark.parametrize("size", [1, 19, 199, 200, 400])
def test_usual_documents_of_a_group_of_any_size_are_kept(spark, size):
    # Made-up texts: this source marks many words with a dollar sign, which is unusual for the language but not for the source.
    rng = random.Random(size)
    words = [f"w{i}" for i in range(5000)]
    text = lambda signs: " ".join(("$" if rng.random() < signs else "") + w for w in rng.sample(words, 80))
    rows = [(i, text(0.5), "en", "prices") for i in range(size)] + [(1000 + i, text(0), "en", "news") for i in range(300)]
    rows += [(2000, "$" * 2000 + " " + text(0), "en", "news"), (2001, "$" * 2000 + " " + text(0), "en", "prices")]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert set(range(size)) | set(range(1000, 1300)) <= kept
    assert 2000 not in kept and (size < 19 or 2001 not in kept)
