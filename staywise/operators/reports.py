"""Summary tables over the feature rows.

Every report is an aggregate that returns a small table; nothing is pulled
to the driver.  Top-k lists break count ties by the value itself in
code-point order, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.operators.features import LABEL

HISTOGRAM_FEATURES = ("avg_past_months", "num_education", "num_past_experience")

CORRELATION_COLUMNS = (
    "retained",
    "mean_acceptance_rate",
    "mean_graduation_rate",
    "mean_avg_cost_after_aid",
    "avg_past_months",
    "recommendations_count",
    "num_education",
    "num_past_experience",
)


def value_counts(df: DataFrame, col: str = "title") -> DataFrame:
    """Rows per exact non-NULL value (blank values are counted)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def top_values(df: DataFrame, col: str = "title", k: int = 10) -> DataFrame:
    """The ``k`` most frequent values with ``rank`` (1 = most rows) and ``count``.

    Each partition keeps its own best ``k`` before a single task merges
    them, so at most ``k`` rows per partition meet in one place.
    """
    counts = value_counts(df, col).orderBy(F.desc("count"), F.asc(col)).limit(k)
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc(col))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), col, "count")


def keep_top_values(df: DataFrame, col: str = "title", k: int = 10) -> DataFrame:
    """Rows whose value is among the ``k`` most frequent (at most ``k`` keys broadcast)."""
    top = F.broadcast(top_values(df, col, k).select(col))
    return df.join(top, col, "left_semi")


def retention_by_top_value(df: DataFrame, col: str = "title", label: str = LABEL, k: int = 10) -> DataFrame:
    """Rows per top value and class 0 and 1, zero counts included."""
    top = top_values(df, col, k).select(col)
    grid = top.select(col, F.explode(F.array(F.lit(0), F.lit(1))).alias(label))
    counts = keep_top_values(df, col, k).groupBy(col, label).agg(F.count(F.lit(1)).alias("count"))
    return (
        F.broadcast(grid)
        .join(counts, [col, label], "left")
        .select(col, F.col(label).cast("int").alias(label), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def top_value_retention(df: DataFrame, col: str = "title", label: str = LABEL, k: int = 10) -> DataFrame:
    """Per top value: rank, rows, rows with label 1 and their share."""
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("jobs"), F.count_if(F.col(label) == 1).alias("retained_jobs"))
        .orderBy(F.desc("jobs"), F.asc(col))
        .limit(k)
    )
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("jobs"), F.asc(col))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        col,
        "jobs",
        "retained_jobs",
        (F.col("retained_jobs") / F.col("jobs")).alias("share"),
    )


def histogram_by_label(
    df: DataFrame,
    cols: Sequence[str] = HISTOGRAM_FEATURES,
    label: str = LABEL,
    bins: int = 30,
    shared_edges: bool = False,
) -> DataFrame:
    """Equal-width bin counts per feature and class.

    Each class gets its own range unless ``shared_edges``.  A constant
    range is widened by 0.5 on both sides and the maximum falls into the
    last bin.  Empty bins are reported with count 0.
    """
    long = df.select(
        F.col(label).cast("int").alias(label),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])).alias("v"),
    ).select(label, "v.feature", "v.x").where(F.col("x").isNotNull())

    ranges = long.groupBy("feature", label).agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    if shared_edges:
        # The range table has one row per feature and class; this window is tiny.
        per_feature = Window.partitionBy("feature")
        ranges = ranges.select(
            "feature", label, F.min("lo0").over(per_feature).alias("lo0"), F.max("hi0").over(per_feature).alias("hi0")
        )
    ranges = ranges.select(
        "feature",
        label,
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    # At most (features x classes) rows: broadcast is bounded by construction.
    ranges = F.broadcast(ranges)
    nb = F.lit(bins)
    binned = long.join(ranges, ["feature", label]).select(
        "feature",
        label,
        F.least(nb.cast("bigint"), 1 + F.floor(nb * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")))).cast("int").alias("bin"),
    )
    counts = binned.groupBy("feature", label, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("feature", label, "lo", "hi", F.explode(F.sequence(F.lit(1), nb)).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / nb
    return grid.join(counts, ["feature", label, "bin"], "left").select(
        "feature",
        label,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, over pairwise complete rows.

    One global aggregate holds an expression for each unordered pair.  A pair with
    fewer than two complete rows, or where either column is constant on them (its
    minimum equals its maximum), gets NULL.
    """
    cols = list(cols)
    found = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
            varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
            found.append(F.when(varied, F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))).alias(f"{a} {b}"))
    row = df.agg(*found)
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a} {b}`" if cols.index(a) <= cols.index(b) else f"`{b} {a}`").alias("corr")) for a in cols for b in cols]
    return row.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.a", "pair.b", "pair.corr")


def retention_by_value(df: DataFrame, col: str = "num_past_experience", label: str = LABEL) -> DataFrame:
    """Per value of ``col``: jobs, jobs with label 1, their share and the mean prior tenure."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("int").alias(col))
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.col(label) == 1).alias("retained_jobs"),
            F.avg("avg_past_months").alias("mean_prior_tenure"),
        )
        .select(col, "jobs", "retained_jobs", (F.col("retained_jobs") / F.col("jobs")).alias("share"), "mean_prior_tenure")
    )


def label_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and share per class, with the total."""
    counts = df.groupBy(F.col(label).cast("int").alias(label)).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class (at most a handful): a global window is bounded.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select(label, "rows", total.alias("total")).select(
        label, "rows", "total", (F.col("rows") / F.col("total")).alias("share")
    )
