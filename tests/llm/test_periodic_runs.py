"""Runs of repeating words against a search of every period."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from railcast.llm import periodic_runs as pr


def plain_runs(words):
    """Start, length and smallest period of every run, by trying all periods."""
    found = {}
    for period in range(len(words) // 3, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found[start, end - start + period] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


unit = st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=12), st.sampled_from([1, 1, 2, 3, 5, 9]))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(unit, max_size=12))
def test_runs_equal_a_search_of_all_periods(units):
    words = [word for some, times in units for word in some * times]
    assert pr.word_runs(words) == sorted(plain_runs(words), key=lambda run: (run[0], run[2]))


def test_report(spark):
    long = " ".join(f"w{i % 5000}" for i in range(16000))
    texts = [(1, "x  y\n" * 20 + "end"), (2, None), (3, ""), (4, "x y " * 3), (5, long), (5, long)]
    rows = {r.doc_id: r for r in pr.run_report(spark.createDataFrame([(*t, 0) for t in texts], "doc_id bigint, text string, runs int")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 1, 0, 40, 2, 20000, digest("0,40,2\n"), digest("x y end"))
    for i in (2, 3):
        assert tuple(rows[i]) == (i, 0, None, None, None, None, digest(""), digest(""))
    assert rows[4].collapsed_sha256 == digest("x y x y x y")
    assert tuple(rows[5])[1:6] == (1, 0, 16000, 5000, 3200)
    assert pr.run_report(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_the_run_with_most_periods_comes_first(spark):
    text = " ".join(["a", "b", "c"] * 9 + ["d"] + ["e", "f"] * 18 + ["g"] + ["h", "i"] * 18)
    row = pr.run_report(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 28, 36, 2)
