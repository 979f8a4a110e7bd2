"""Mix sources to target weights by entropy balancing.

Every document gets the rate ``exp(lambda * size / mean size)`` of its source, at
most ``limit``.  Of all rates that give the source its target number of words,
these stay closest to one copy of each document.  The multipliers are the
solution of a convex dual, found by Newton steps whose sums run over all
documents.  Rates are then rounded into whole copies so that a source's words
stay on target.  Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"

#: Columns that a mix adds.
ADDED = ("mix_size", "mix_source_size", "mix_target", "mix_copies")

#: Documents rounded together, relative error of a source's words at which Newton stops, and most steps.
ROUNDED_TOGETHER, TOLERANCE, STEPS = 256, 1e-9, 60


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_copies(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: int = 2) -> DataFrame:
    """Add ``mix_size, mix_source_size, mix_target`` and ``mix_copies`` to documents.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words; what a source can't take within ``limit`` copies of
    each document goes to the others by weight.  Rows that agree in ``doc_id``,
    source and size get the same number of copies.  A text without words has
    size 0 and stays once.  No rows give no rows.  Columns of the added names are
    replaced; all others are kept, whatever they are called.
    """
    own = documents.drop(*ADDED)
    sized = own.select("source", "doc_id", word_count(F.col("text")).alias("mix_size"), F.struct(*own.columns).alias("row"))
    units = materialize(
        sized.groupBy(F.col("source").alias("unit_source"), F.col("doc_id").alias("unit_id"), F.col("mix_size").alias("unit_size")).agg(F.count("*").alias("rows")),
        "mix-units",
    )
    sizes = units.groupBy("unit_source", "unit_size").agg(F.sum("rows").alias("rows"), F.count("*").alias("units"))
    sizes = materialize(sizes, "mix-sizes")
    sources = materialize(targets(sizes, weights, share, limit), "mix-targets")
    solved = multipliers(sizes, sources, limit)
    copies = rounded(units, solved, limit)
    same = F.col("source").eqNullSafe(F.col("unit_source")) & F.col("doc_id").eqNullSafe(F.col("unit_id")) & (F.col("mix_size") == F.col("unit_size"))
    return sized.join(copies, same).select("row.*", *ADDED)


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: int) -> DataFrame:
    """Words each source shall give: its share by weight, but ``limit`` times its own at most.

    Filling up by weight until some source is full, and so on, ends at one level:
    every source takes ``level * weight`` or its limit.
    """
    totals = sizes.groupBy("unit_source").agg(F.sum(F.col("unit_size") * F.col("rows")).alias("source_size"), F.sum("units").alias("units"))
    in_order = Window.orderBy(F.col("unit_source").asc_nulls_last())  # a row for each source
    place = F.row_number().over(in_order) - 1
    totals = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    totals = totals.withColumn("most", F.col("source_size") * F.lit(float(limit)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("unit_source").asc_nulls_last())
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    totals = totals.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    return totals.select("unit_source", "units", "source_size", F.least("most", F.coalesce(reached * F.col("weight"), F.col("most"))).alias("target"))


def multipliers(sizes: DataFrame, sources: DataFrame, limit: int) -> DataFrame:
    """Solve every source's dual by safeguarded Newton steps on the log of its words.

    Sums are exact decimals, so that reruns agree to the last bit.
    """
    small = sizes.groupBy("unit_source").agg(
        F.min(F.when(F.col("unit_size") > 0, F.col("unit_size"))).alias("least_size"),
        (F.sum(F.col("unit_size") * F.col("rows")) / F.sum("rows")).alias("mean_size"),
    ).withColumnRenamed("unit_source", "small_source")
    ratio = F.log(F.col("target") / F.col("source_size")) * F.col("mean_size") / F.col("least_size")
    state = sources.join(small, F.col("unit_source").eqNullSafe(F.col("small_source"))).drop("small_source")
    full = (F.col("source_size") == 0) | (F.col("target") >= limit * F.col("source_size"))
    state = state.withColumns(
        {
            "solved": full,
            "lambda": F.when(full, 0.0).otherwise(F.log(F.col("target") / F.col("source_size"))),
            "low": F.least(ratio, F.lit(0.0)),
            "high": F.when(ratio > 0, F.log(F.lit(float(limit))) * F.col("mean_size") / F.col("least_size")).otherwise(0.0),
            "full": full,
        }
    )
    state = materialize(state, "mix-state")
    for _ in range(STEPS):
        if not state.where(~F.col("solved")).limit(1).count():
            return state
        active = state.where(~F.col("solved")).select(F.col("unit_source").alias("active_source"), "lambda", "mean_size")
        scale = F.col("unit_size") / F.col("mean_size")
        rate = F.exp(F.least(F.col("lambda") * scale, F.lit(700.0)))
        words = F.col("rows") * F.col("unit_size")
        sums = (
            sizes.join(active, F.col("unit_source").eqNullSafe(F.col("active_source")))
            .groupBy("active_source")
            .agg(
                F.sum((words * F.least(rate, F.lit(float(limit)))).cast("decimal(38,9)")).cast("double").alias("given"),
                F.sum(F.when(rate < limit, words * scale * rate).otherwise(0.0).cast("decimal(38,9)")).cast("double").alias("slope"),
            )
        )
        step = F.col("lambda") + F.log(F.col("target") / F.col("given")) * F.col("given") / F.col("slope")
        low = F.when(F.col("given") < F.col("target"), F.col("lambda")).otherwise(F.col("low"))
        high = F.when(F.col("given") > F.col("target"), F.col("lambda")).otherwise(F.col("high"))
        done = F.abs(F.col("given") - F.col("target")) <= TOLERANCE * F.col("target")
        moved = state.join(sums, F.col("unit_source").eqNullSafe(F.col("active_source")) & ~F.col("solved"), "left").withColumns({"new_low": low, "new_high": high, "step": step, "done": done})
        inside = (F.col("step") > F.col("new_low")) & (F.col("step") < F.col("new_high"))
        state = materialize(
            moved.select(
                "unit_source", "units", "source_size", "target", "least_size", "mean_size", "full",
                (F.col("solved") | F.coalesce("done", F.lit(False))).alias("solved"),
                F.when(F.col("solved") | F.col("done"), F.col("lambda")).when(inside, F.col("step")).otherwise((F.col("new_low") + F.col("new_high")) / 2).alias("lambda"),
                F.when(F.col("solved"), F.col("low")).otherwise(F.col("new_low")).alias("low"),
                F.when(F.col("solved"), F.col("high")).otherwise(F.col("new_high")).alias("high"),
            ),
            "mix-state",
        )
    raise RuntimeError(f"the word targets were not met within {STEPS} Newton steps")


def rounded(units: DataFrame, solved: DataFrame, limit: int) -> DataFrame:
    """Whole copies of each document.

    A source's documents are dealt into groups of about ``ROUNDED_TOGETHER``.  In a
    group, longest first, each gets the whole number of copies that best makes up
    for what the group has given too much or too little so far, so that short
    documents even out what long ones leave.
    """
    sources = solved.select(F.col("unit_source").alias("solved_source"), "units", "source_size", "target", "full", "lambda", "mean_size")
    rate = F.when(F.col("full") & (F.col("unit_size") > 0), float(limit)).when(F.col("unit_size") == 0, 1.0).otherwise(
        F.least(F.exp(F.least(F.col("lambda") * F.col("unit_size") / F.col("mean_size"), F.lit(700.0))), F.lit(float(limit)))
    )
    group = F.pmod(F.xxhash64("unit_id", "unit_size"), F.ceil(F.col("units") / ROUNDED_TOGETHER))
    dealt = units.join(sources, F.col("unit_source").eqNullSafe(F.col("solved_source"))).select(
        "unit_source", "source_size", "target", group.alias("group"),
        F.struct((F.col("unit_size") * F.col("rows")).cast("double").alias("words"), F.col("unit_id"), F.col("unit_size"), rate.alias("rate")).alias("unit"),
    )
    together = dealt.groupBy("unit_source", "source_size", "target", "group").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("list"))
    whole = f"if(x.words = 0, 1, cast(greatest(0, least({limit}, round(x.rate + s.owed / x.words))) as int))"
    counted = F.expr(
        f"""aggregate(list, named_struct('owed', 0D, 'copies', cast(array() as array<int>)),
            (s, x) -> named_struct('owed', s.owed + x.words * (x.rate - {whole}), 'copies', concat(s.copies, array({whole})))).copies"""
    )
    each = together.select("unit_source", "source_size", "target", F.explode(F.arrays_zip("list", counted.alias("copies"))).alias("row"))
    return each.select(
        "unit_source", F.col("row.list.unit_id").alias("unit_id"), F.col("row.list.unit_size").alias("unit_size"),
        F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"), F.col("row.copies").alias("mix_copies"),
    )


def mixed(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns."""
    rows = documents.select("doc_id", "source", "text", F.struct(*documents.columns).alias("row"))
    taken = with_copies(rows, **settings).where("mix_copies > 0")
    return taken.select("row", F.explode(F.expr("sequence(1, mix_copies)"))).select("row.*")
