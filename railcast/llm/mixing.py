"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times on average. The whole part of
that number is certain. The fraction is rounded pair by pair: mass, counted in words, moves at random
from one document to another until one of them is whole, so a pair's words stay the same in sum. Groups
of documents do this independently and leave one fractional document each; these meet in the next level
of a tree, up to one per source.

A document of over 1 % of its source would often be that last one. So such documents, fewer than 100 per source, are
rounded first, the longest before the others. Each is paired with the rest of its source, which takes up the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railcast.llm.tables import let, read_table, words_of, written

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
GROUP = 64
SEED = 17
WHOLE = 1e-9
#: A document is long if this many times its size is more than its source's size.
LONG = 100


def source_targets(sized: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """One row per source: its documents, its size and the words it should give to the mix.

    Sources in code point order (null last) take the weights in turn. A target above ``most`` times the
    source's size stops there, and the others share the rest by weight. Sorted by the level at which a
    source is full, the full ones come first, so running sums give the final level without a loop: it is
    the one that the first source with room left sees, and all after it see lower ones.
    The windows run over one row per source.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fills.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    levels = (
        sized.groupBy("source")
        .agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn(
            "level",
            (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards),
        )
        .withColumn("final", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(every))
    )
    target = F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap")))
    return levels.select("source", "n_docs", "source_size", target.alias("target"))


def _uniform(*parts) -> Column:
    """A number in [0, 1) that depends on its arguments alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _round_long(members: Column, most: float) -> Column:
    """The long documents with whole copies (done), and the target (left) and size (rest) of their source without them."""

    def add(state: Column, doc: Column) -> Column:
        def choose(rate: Column) -> Column:
            low = F.floor(rate).cast("double")
            high = F.least(low + 1, F.lit(float(most)))
            rises = _uniform(doc["row_key"], state["rest"], F.lit(SEED)) < rate - low
            miss = lambda copies: let(state["left"] - copies * doc["size"], lambda left: F.greatest(
                -left, left - most * (state["rest"] - doc["size"]), F.lit(0.5)))  # half a word is no miss
            first, second = F.when(rises, high).otherwise(low), F.when(rises, low).otherwise(high)
            return F.when(miss(first) <= miss(second), first).otherwise(second)

        rate = F.greatest(F.lit(0.0), F.least(F.lit(float(most)), state["left"] / state["rest"]))
        return let(let(rate, choose), lambda copies: F.struct(
            (state["left"] - copies * doc["size"]).alias("left"),
            (state["rest"] - doc["size"]).alias("rest"),
            F.concat(state["done"], F.array(doc.withField("copies", copies))).alias("done"),
        ))

    none = F.array().cast("array<struct<size:bigint,row_key:bigint,doc_id:bigint,copies:double>>")
    start = F.struct(F.col("target").alias("left"), F.col("source_size").alias("rest"), none.alias("done"))
    return F.aggregate(members, start, add)


def _settle(held: Column, other: Column, level: int) -> Column:
    """Moves words between two fractional documents until one is whole: (the other, the whole one)."""

    def moved(unit: Column, part: Column) -> Column:
        near = F.when(part < WHOLE, 0.0).when(part > 1 - WHOLE, 1.0).otherwise(part)
        return unit.withField("part", near)

    def with_room(room: Column) -> Column:
        up = F.least(room["held_room"], room["other_mass"])
        down = F.least(room["held_mass"], room["other_room"])
        rises = _uniform(held["key"], other["key"], F.lit(SEED + level)) * (up + down) < down
        change = F.when(rises, up).otherwise(-down)
        return let(change, lambda d: F.struct(
            moved(held, held["part"] + d / held["size"]).alias("a"),
            moved(other, other["part"] - d / other["size"]).alias("b"),
        ))

    rooms = F.struct(
        (held["size"] * held["part"]).alias("held_mass"),
        (held["size"] * (1 - held["part"])).alias("held_room"),
        (other["size"] * other["part"]).alias("other_mass"),
        (other["size"] * (1 - other["part"])).alias("other_room"),
    )
    whole = lambda unit: (unit["part"] == 0.0) | (unit["part"] == 1.0)
    return let(let(rooms, with_room), lambda p: F.when(whole(p["a"]), F.struct(p["b"].alias("held"), p["a"].alias("done")))
               .otherwise(F.struct(p["a"].alias("held"), p["b"].alias("done"))))


def _round_groups(units: DataFrame, level: int) -> DataFrame:
    """One level of the tree: of each group's fractional documents, at most one stays fractional."""
    unit_type = dict(units.dtypes)["unit"]
    none = F.lit(None).cast(unit_type)
    start = F.struct(none.alias("held"), F.array().cast(f"array<{unit_type}>").alias("done"))
    is_whole = lambda unit: (unit["part"] == 0.0) | (unit["part"] == 1.0)

    def add(state: Column, unit: Column) -> Column:
        free = state["held"].isNull() | is_whole(state["held"])
        kept = F.when(state["held"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(state["held"])))
        return F.when(free, F.struct(unit.alias("held"), kept.alias("done"))).otherwise(
            let(_settle(state["held"], unit, level), lambda s: F.struct(
                s["held"].alias("held"), F.concat(state["done"], F.array(s["done"])).alias("done"))))

    # Long documents first: the short ones that follow leave little to round at the end.
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("unit.size")).alias("o"), F.col("unit.key").alias("k"), "unit")))
    return (
        units.groupBy("source", "n_groups", F.pmod(F.xxhash64("unit.key", F.lit(level)), F.col("n_groups")).alias("g"))
        .agg(ordered.alias("members"))
        .select("source", "n_groups", F.aggregate(F.transform("members", lambda m: m["unit"]), start, add).alias("s"))
        .select("source", "n_groups", F.explode(F.concat("s.done", F.array("s.held"))).alias("unit"))
    )


def mixing_plan(docs: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES, group: int = GROUP) -> DataFrame:
    """How often the mix takes each document: doc_id, row_key, size, source_size, target, copies, taken.

    ``docs`` has doc_id, text and source. One row comes back per input row, repeated ones included. Null
    text and text without words have size 0 and are never taken. The same input gives the same mix.
    A source misses its target by less than one of its documents, and by less than 1 % of its size if other documents
    can make up for the long ones.
    """
    sized = written(
        docs.select(
            "doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"),
            F.xxhash64("doc_id", "source", "text").alias("row_key"),
        ),
        "mix-sizes",
    )
    targets = written(source_targets(sized, weights, share, most), "mix-targets")
    known = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    is_long = F.col("size") * LONG > F.col("source_size")
    longest_first = F.reverse(F.sort_array(F.collect_list(F.struct("size", "row_key", F.col("doc_id").cast("bigint").alias("doc_id")))))
    long = known.where(is_long).groupBy("source", "source_size", "target").agg(longest_first.alias("members"))
    long = written(long.select("source", "source_size", "target", _round_long(F.col("members"), most).alias("s")), "mix-long")
    others = long.select(F.col("source").alias("of"), "s.left", "s.rest", F.lit(True).alias("some"))
    left, rest = (F.when(F.col("some"), F.col(a)).otherwise(F.col(b)) for a, b in (("left", "target"), ("rest", "source_size")))
    rate = F.when(rest > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), left / rest))).otherwise(0.0)
    unit = lambda base, part: F.struct(
        F.col("row_key").alias("key"), "doc_id", "size", "source_size", "target", base.cast("long").alias("base"), part.alias("part")
    ).alias("unit")
    planned = (
        known.where(~is_long)
        .join(others, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("rate", rate)
        .withColumn("rate", F.when(F.abs(F.col("rate") - F.round("rate")) < WHOLE, F.round("rate")).otherwise(F.col("rate")))
        .select("source", F.ceil(F.col("n_docs") / group).cast("long").alias("n_groups"), unit(F.floor("rate"), F.col("rate") - F.floor("rate")))
    )
    whole = long.select("source", "source_size", "target", F.explode("s.done").alias("d")).select("source", "source_size", "target", "d.*")
    whole = whole.select("source", F.lit(1).cast("long").alias("n_groups"), unit(F.col("copies"), F.lit(0.0)))
    open_part = (F.col("unit.part") > 0) & (F.col("unit.part") < 1) & (F.col("unit.size") > 0)
    results = [whole, planned.where(~open_part)]
    left, level = planned.where(open_part), 0
    widest = targets.agg(F.max("n_docs")).first()[0] or 0
    while widest > 0:
        rounded = written(_round_groups(left, level), f"mix-level-{level}")
        results.append(rounded.where(~open_part))
        left = rounded.where(open_part).withColumn("n_groups", F.ceil(F.col("n_groups") / group).cast("long"))
        widest, level = 0 if widest <= group else -(-widest // group), level + 1
    # One document per source is still fractional: it goes to the nearer whole number.
    results.append(left.withColumn("unit", F.col("unit").withField("part", F.round("unit.part"))))
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    copies = F.when(F.col("unit.size") > 0, F.col("unit.base") + F.col("unit.part").cast("long")).otherwise(F.lit(0).cast("long"))
    return every.select(
        "unit.doc_id", F.col("unit.key").alias("row_key"), "unit.size", "unit.source_size", "unit.target",
        copies.alias("copies"), (copies * F.col("unit.size")).alias("taken"),
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with the columns of ``docs``."""
    plan = mixing_plan(docs, **settings).where("copies > 0").select("row_key", "copies")
    texts = docs.select(F.xxhash64("doc_id", "source", "text").alias("of"), F.struct("*").alias("doc"))
    return (
        plan.join(texts.dropDuplicates(["of"]), F.col("row_key") == F.col("of"))
        .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("doc.*")
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mixes all documents: per document its size, its source's size and target, and the words taken."""
    plan = mixing_plan(read_table(spark, sf_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")
