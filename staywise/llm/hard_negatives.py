"""Hard negatives: vectors of another label that score just below an anchor's positives.

Vectors are cut into segments of equal length, and each segment's mean and standard
deviation are stored.  For two segments of length n the inner product lies within
``n * (mean * mean' +- deviation * deviation')``, so sums over the segments bound the
score of a pair.  Pairs are tested with long segments first, then with short ones, and
only those that could still be among the best are scored exactly.

All vectors meet all anchors, in blocks of vectors and packs of anchors that are dealt
by hashes of their ids.  So neither a common label nor copies of a vector make a
block larger.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.vector_blocks import list_column, matrix, products
from staywise.workspace import materialize

#: Vectors in a block, anchors in a pack, and vectors compared at a time.
BLOCK_ROWS, PACK_ROWS, STEP = 8000, 2000, 500

#: Length of the stored segments, and how many of them are joined in each round of tests.
SEGMENT, JOINED = 4, (4, 1)

FOUND = "anchor_id long, place int, vec_id long, score long"


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` hold ``vec_id long, vector array<bigint>, label``, all of one length
    (see ``valid_vectors`` and ``quantized``); ``anchors`` are some of them.  Rows
    without a label take no part.  An anchor's positives are the ``positives`` other
    vectors of its label with the largest inner products.  Negatives have another
    label and between ``lowest`` and ``highest`` percent of the positive's score; the
    ``negatives`` largest are returned.  Ties go to the smaller id, and where fewer
    qualify, all are returned.  An anchor without positives, or a positive without
    negatives, has no rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    known = vectors.where("label is not null").select("vec_id", "vector", "label").mapInArrow(summarized, "vec_id long, label string, vector array<bigint>, means array<double>, deviations array<double>")
    known = materialize(known, "segment-summaries")
    chosen = materialize(known.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    blocks, packs = (max(1, math.ceil(rows.count() / size)) for rows, size in ((known, BLOCK_ROWS), (chosen, PACK_ROWS)))
    everything = F.array(F.struct(F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    liked = best(known, chosen.withColumn("ranges", everything), blocks, packs, positives, same_label=True)
    liked = materialize(liked.select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    share = F.col("positive_score").cast("decimal(20,0)")
    within = F.struct(F.ceil(share * lowest / 100).cast("long").alias("low"), F.floor(share * highest / 100).cast("long").alias("high"))
    ranges = liked.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", within.alias("range")))), lambda x: x["range"]).alias("ranges"))
    found = best(known, chosen.join(ranges, "vec_id"), blocks, packs, negatives, same_label=False)
    found = found.select("anchor_id", (F.col("place") + 1).alias("of"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(liked.withColumnRenamed("rank", "of"), ["anchor_id", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def summarized(batches):
    """Add the mean and deviation of every segment; a last short one is filled with zeros."""
    for batch in batches:
        rows = matrix(batch["vector"]).astype(np.float64)
        parts = np.pad(rows, ((0, 0), (0, -rows.shape[1] % (SEGMENT * max(JOINED))))).reshape(len(rows), -1, SEGMENT)
        columns = [batch["vec_id"], batch["label"].cast(pa.string()), batch["vector"], *(list_column(x, pa.float64()) for x in (parts.mean(axis=2), parts.std(axis=2)))]
        yield pa.record_batch(columns, ["vec_id", "label", "vector", "means", "deviations"])


def best(known: DataFrame, asked: DataFrame, blocks: int, packs: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors for every range of scores that an anchor asks for.

    ``asked`` has the columns of ``known`` and ``ranges``.  Returns ``anchor_id, place,
    vec_id, score, rank``, where ``place`` is the range's index.
    """

    def meet(block: pa.Table, pack: pa.Table) -> pa.Table:
        return search(block, pack, k, same_label)

    dealt = known.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "pack": F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))})
    sent = asked.withColumns({"pack": F.pmod(F.xxhash64("vec_id", F.lit("pack")), F.lit(packs)).cast("int"), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))})
    found = dealt.groupBy("block", "pack").cogroup(sent.groupBy("block", "pack")).applyInArrow(meet, FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")  # at most k rows for each block
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def search(block: pa.Table, pack: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best pairs of a block and a pack.

    The vectors come in ascending order of their ids, a few at a time.  What was found
    so far raises the score that the next ones must reach.
    """
    kept = [np.zeros(0, np.int64) for _ in range(4)]  # anchor, place, id, score
    if not block.num_rows or not pack.num_rows:
        return found_table(kept, pack["vec_id"].to_numpy())
    block = block.take(pa.array(np.argsort(block["vec_id"].to_numpy(), kind="stable")))
    ids, own = block["vec_id"].to_numpy(), pack["vec_id"].to_numpy()
    labels = np.unique(block["label"].to_pylist() + pack["label"].to_pylist(), return_inverse=True)[1]
    labels, own_labels = labels[: len(ids)], labels[len(ids) :]
    rows, wanted = matrix(block["vector"]), matrix(pack["vector"])
    levels = [(SEGMENT * n, joined(block, n), joined(pack, n)) for n in JOINED]
    ranges = pack["ranges"].to_pylist()
    places = max(map(len, ranges))
    low, high = (np.array([[r[end] for r in line] + [fill] * (places - len(line)) for line in ranges]) for end, fill in (("low", 1), ("high", 0)))
    low = np.where(low > high, 1 << 62, low)
    least = low.copy()
    for at in range(0, len(ids), STEP):
        part = slice(at, at + STEP)
        open_ = (own_labels[:, None] == labels[part]) == same_label
        open_ &= own[:, None] != ids[part]
        for length, (means, deviations), (own_means, own_deviations) in levels:
            middle, spread = length * own_means @ means[part].T, length * own_deviations @ deviations[part].T
            spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding
            near = np.zeros_like(open_)
            for place in range(places):
                near |= (middle + spread >= least[:, place, None]) & (middle - spread <= high[:, place, None])
            open_ &= near
        anchors, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        if not len(anchors):
            continue
        scores = products(wanted[anchors], rows[part][columns], exact_integers=True)
        open_ = open_[np.ix_(anchors, columns)]
        for place in range(places):
            line, column = np.nonzero(open_ & (scores >= least[anchors, place, None]) & (scores <= high[anchors, place, None]))
            new = anchors[line], np.full(len(line), place), ids[part][columns[column]], scores[line, column]
            kept = [np.concatenate(x) for x in zip(kept, new)]
        order = np.lexsort((kept[2], -kept[3], kept[1], kept[0]))
        group = (kept[0] * places + kept[1])[order]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        kept, rank = [x[order[rank < k]] for x in kept], rank[rank < k]
        last = rank == k - 1
        least[kept[0][last], kept[1][last]] = kept[3][last]
    return found_table(kept, own)


def joined(table: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of segments that are ``n`` times as long as the stored ones."""
    means, deviations = (matrix(table[c]).reshape(table.num_rows, -1, n) for c in ("means", "deviations"))
    middle = means.mean(axis=2)
    return middle, np.sqrt((deviations**2 + (means - middle[:, :, None]) ** 2).mean(axis=2))


def found_table(kept: list[np.ndarray], own: np.ndarray) -> pa.Table:
    return pa.table({"anchor_id": own[kept[0]], "place": kept[1].astype(np.int32), "vec_id": kept[2], "score": kept[3]})
