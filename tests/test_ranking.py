"""Ranks in slices against a plain sort."""

import random

from pyspark.sql import functions as F

from staywise.operators import ranking


def test_ranks_equal_a_sort_where_most_rows_tie(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SAMPLED", 5)
    draw = random.Random(2)
    rows = [(f"p{i:05d}", 0.5 if i % 3 else round(draw.random(), 2)) for i in range(3000)]  # two thirds tie
    df = spark.createDataFrame(rows, "id string, p double").repartition(6)
    ranked = ranking.with_rank(df, F.struct((-F.col("p")).alias("p"), F.col("id").alias("id")), slices=20)
    assert ranked.columns == ["id", "p", "rank"]
    want = {i: n for n, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)}
    assert {r.id: r.rank for r in ranked.collect()} == want


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([("b",), ("a",)], "id string")
    assert sorted(map(tuple, ranking.with_rank(df, F.struct("id")).collect())) == [("a", 1), ("b", 2)]
    assert ranking.with_rank(df.where("false"), F.struct("id")).count() == 0
