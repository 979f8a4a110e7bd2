"""Hard negatives against all inner products."""

import numpy as np
import pyarrow as pa
import pytest

from staywise.llm import hard_negatives as hn

COLUMNS = "vec_id long, vector array<bigint>, label int"


def expected(rows, anchors):
    vectors, labels = {i: np.array(v, dtype=object) for i, v, _ in rows}, {i: x for i, _, x in rows}
    known = [i for i in vectors if labels[i] is not None]
    out = set()
    for a in anchors:
        if labels[a] is None:
            continue
        scores = {i: int(vectors[a] @ vectors[i]) for i in known if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            near = [i for i in ranked if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(a, p, r, n, scores[p], scores[n]) for r, n in enumerate(near[:3], 1)}
    return out


@pytest.mark.parametrize("step, block_rows", [(500, 8000), (7, 90)])
def test_negatives_match_all_products(spark, monkeypatch, step, block_rows):
    """Clustered vectors with many copies, ties, small labels and negative scores."""
    monkeypatch.setattr(hn, "STEP", step)
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hn, "PACK_ROWS", 9)
    draw = np.random.default_rng(8)
    centres = draw.integers(-40, 40, (6, 18))
    rows = [(i, (centres[i % 6] + draw.integers(-12, 12, 18)).tolist(), int(draw.integers(0, 3))) for i in range(400)]
    rows += [(1000 + i, rows[5][1], i % 2) for i in range(150)] + [(2000, rows[0][1], 9), (2001, rows[1][1], None), (2002, [0] * 18, 1)]
    anchors = [i for i, _, _ in rows if i % 25 == 0]
    df = spark.createDataFrame(rows, COLUMNS)
    found = hn.hard_negatives(df, df.where("vec_id % 25 = 0"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, anchors)


def test_segments_bound_the_scores():
    draw = np.random.default_rng(1)
    rows = draw.integers(-99, 99, (40, 64)).astype(float)
    (batch,) = hn.summarized([pa.record_batch([pa.array(range(40)), pa.array(["a"] * 40), pa.array(rows.astype(int).tolist())], ["vec_id", "label", "vector"])])
    exact = rows @ rows.T
    for n in hn.JOINED:
        means, deviations = hn.joined(pa.table(batch), n)
        middle, spread = hn.SEGMENT * n * means @ means.T, hn.SEGMENT * n * deviations @ deviations.T
        assert (np.abs(exact - middle) <= spread + 1e-6).all()


def test_few_and_no_vectors(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert hn.hard_negatives(none, none).count() == 0
    one = spark.createDataFrame([(1, [1, 2], 0), (2, [1, 2], 1), (3, [1, 2], None)], COLUMNS)
    assert hn.hard_negatives(one, one).count() == 0
