"""Physical-plan properties of the main jobs."""

import contextlib
import io
import re

import pytest

from staywise.operators import text as txt
from staywise.plans import features as pf
from staywise.plans import modeling as pm
from staywise.sources.tables import TableFolder
from staywise.workspace import materialize


def _executed(df) -> str:
    """Formatted plan after running ``df``, so adaptive decisions are final."""
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_rows_prune_nested_fields_and_shuffle_once(spark, sf001):
    t = TableFolder(spark, sf001)
    plan = _executed(pf.build_feature_rows(t.profile_snapshots(), t.institutions()))
    schemas = [s for s in re.findall(r"ReadSchema: (.*)", plan) if "experience" in s]
    assert schemas, plan
    assert schemas[0] == (
        "struct<id:string,recommendations_count:bigint,experience:array<struct<title:string,subtitle:string,"
        "company_id:bigint,duration:string,duration_short:string>>,education:array<struct<title:string>>,timestamp:timestamp>"
    )
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    final = plan.split("== Initial Plan ==")[0]
    # The snapshot shuffle on the person key runs once; the education branch reuses it.
    assert "ReusedExchange" in final, final


def test_embedding_plan_has_no_row_python_udf(spark, sf001):
    plan = _executed(pm.run_embed_features(spark, sf001))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_rows_stay_narrow_when_one_text_column_has_many_texts(spark, monkeypatch):
    """Jobs and word vectors made up for the test."""
    numbers = [f"cast(id % 7 as double) as {c}" for c in pm.NUMERIC_FEATURES]
    rows = materialize(spark.range(300).selectExpr("cast(id as string) as id", "0 as pos", "concat('title ', id % 3) as title", "concat('employer ', id % 40) as subtitle", *numbers), "rows")
    words = spark.range(40).selectExpr("cast(id as string) as word", "transform(sequence(1, 100), i -> cast(i * id as float)) as vector")
    want = pm.build_embedded_features(rows, words, None).select("id", "pos", "features")
    monkeypatch.setattr(txt, "MAX_BROADCAST_TEXTS", 10)
    embedded = pm.build_embedded_features(rows, words, None).select("id", "pos", "features")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = _executed(embedded)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"Arguments: hashpartitioning\(title#", plan), plan
    found, expected = ({(r.id, r.pos): r.features for r in df.collect()} for df in (embedded, want))
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-9) for k in expected)
