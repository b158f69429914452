"""Quality rules whose limits follow the corpus.

Fixed cutoffs suit one language or source and fail another. Here every language of every source gets its
own limits: mergeable quantile sketches of each measure give the usual range, and a document is rejected
where it lies far outside. Only two plain rules are fixed: too few words, and mostly repeated text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.tables import BLANKS, let, read_table, words_of, written

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SKETCH_SIZE = 800
#: Measure: the least distance above the upper quartile that counts as far outside.
SLACK = {"symbol_share": 0.1, "dup_line_share": 0.5, "repeat_share": 0.2, "word_length": 3.0}
#: Interquartile ranges above the upper quartile.
FENCE = 6.0
#: So many documents of a group have limits twice as wide as the group's spread alone would give.
FEW = 20


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text, the first one included."""

    def of_windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda k: F.coalesce(F.get(s, k)["h"] == F.get(s, k + 1)["h"], F.lit(False))
            hits = F.filter(F.transform(s, lambda x, k: F.when(same(k - 1) | same(k), x["i"])), lambda i: i.isNotNull())
            return F.sort_array(hits)

        def length(p: Column) -> Column:
            steps = F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(let(by_hash, repeated), length)

    unique = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    return let(let(words, of_windows), lambda h: F.when(unique(h), F.lit(0)).otherwise(covered(h))).cast("long")


def text_measures(text: Column) -> Column:
    """The counts behind the rules, of the whole text; all 0 for null and for text without words."""
    text = F.coalesce(text, F.lit(""))
    has_word = lambda line: F.length(F.regexp_replace(line, BLANKS, "")) > 0
    lines = F.filter(F.split(text, "\n"), has_word)
    counts = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        repeated_words(w).alias("n_repeat_words"),
    )
    return let(words_of(text), counts)


def with_measures(docs: DataFrame, keep: Column) -> DataFrame:
    """Per document ``doc`` (the columns named by ``keep``), its lang and source, and its measures."""
    measured = docs.select(keep.alias("doc"), F.col("lang").alias("lang"), F.col("source").alias("source"), text_measures(F.col("text")).alias("m"))
    words = F.greatest(F.col("m.n_words"), F.lit(1))
    return written(measured, "quality-measures").select(
        "*",
        ((F.col("m.n_words") < LEAST_WORDS) | (100 * F.col("m.n_repeat_words") > MOST_REPEATED_PERCENT * F.col("m.n_words"))).alias("base_failed"),
        (F.col("m.n_symbols") / words).alias("symbol_share"),
        (F.col("m.lines.dup") / F.greatest(F.col("m.lines.all"), F.lit(1))).alias("dup_line_share"),
        (F.col("m.n_repeat_words") / words).alias("repeat_share"),
        (F.col("m.word_chars") / words).alias("word_length"),
    )


def group_limits(measured: DataFrame) -> DataFrame:
    """Per language and source the highest usual value of each measure, from documents that pass the plain rules.

    The fewer documents a group has, the less its quantiles say, and the wider its limits are: twice as wide for
    ``FEW`` documents, and hardly wider for thousands.
    """
    def limit(sketch: Column, slack: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(F.lit(slack), FENCE * (high - low)) * (1 + FEW / F.col("n"))

    sketches = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in SLACK)
    )
    return written(sketches.select("lang", "source", *(limit(F.col(m), slack).alias(m) for m, slack in SLACK.items())), "quality-limits")


def judged(docs: DataFrame, keep: Column) -> DataFrame:
    """Per document ``doc``, its measures ``m``, ``base_failed`` and ``kept``.

    Null lang and null source are groups of their own. Repeated rows are judged alike, an empty table
    gives an empty result, and a document whose group has no limits keeps the plain rules' verdict.
    """
    measured = with_measures(docs, keep)
    limits = group_limits(measured).select(F.struct("lang", "source").alias("of"), F.struct(*SLACK).alias("most"))
    same = F.col("lang").eqNullSafe(F.col("of.lang")) & F.col("source").eqNullSafe(F.col("of.source"))
    outside = F.coalesce(F.greatest(*(F.col(m) > F.col(f"most.{m}") for m in SLACK)), F.lit(False))
    return measured.join(limits, same, "left").select("doc", "m", "base_failed", (~F.col("base_failed") & ~outside).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judged(docs, F.struct("*")).where("kept").select("doc.*")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document, the verdict of the plain rules, and whether it is kept."""
    return judged(read_table(spark, sf_dir, "documents"), F.struct("doc_id")).select(
        "doc.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.dup").alias("n_dup_lines"),
        "m.n_repeat_words", "base_failed", "kept",
    )
