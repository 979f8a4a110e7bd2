"""Block-wise inner-product scoring shared by the vector searches.

An index is a set of cells.  A cell that holds many vectors is cut into blocks
of about ``BLOCK_ROWS`` vectors by a hash of the id, so that a cell full of
copies of one vector never meets in one task.  Queries are sent to the blocks
they may find neighbours in, in packs of about ``PACK_ROWS``, and every
(block, pack) pair is one matrix product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1000
PACK_ROWS = 4000


def valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors (as doubles) that can be compared.

    Leaves out rows without an id and vectors that are null, empty or hold null
    or non-finite components.  Vectors of another length than the commonest one
    (the longer at a tie) cannot be compared with the rest and go too.
    """
    usable = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).where(
        "vec_id is not null and size(vector) > 0 and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1)
    found = lengths.collect()
    return usable.where(F.size("vector") == (found[0]["n"] if found else 0))


def bounded_sample(vectors: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the ``rows`` rows whose hashed ids are smallest."""
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).toArrow()
    return picked["vec_id"].to_numpy(), matrix(picked["vector"])


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The equally long lists of an Arrow column as rows of a matrix."""
    rows = len(column)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, -1) if rows else values.reshape(0, 0)


def list_column(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    offsets = np.arange(0, values.size + 1, values.shape[1] or 1, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), type=kind))


def block_of(cell: Column, cell_sizes: dict[int, int]) -> Column:
    """Block number of an index row within its cell."""
    blocks = F.create_map(*[F.lit(x) for c, n in cell_sizes.items() for x in (c, blocks_in(n))])
    return F.pmod(F.xxhash64("vec_id", F.lit("block")), blocks[cell]).cast("int")


def blocks_in(rows: int) -> int:
    return max(1, math.ceil(rows / BLOCK_ROWS))


def best_in_blocks(index: DataFrame, routes: DataFrame, query_rows: int, k: int, exact_integers: bool) -> DataFrame:
    """Best ``k`` candidates of every query in every block it was sent to.

    ``index``: ``cell, block, vec_id, vector``; ``routes``: ``query_id, cell,
    block, vector``.  Returns ``query_id, vec_id, score`` without the query's
    own row.  Integer vectors are multiplied exactly.
    """
    packs = max(1, math.ceil(query_rows / PACK_ROWS))
    kind = "long" if exact_integers else "double"

    def best(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        if not blocks.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64() if exact_integers else pa.float64())})
        ids = blocks["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, rows = ids[order], matrix(blocks["vector"])[order]
        asked, wanted = queries["query_id"].to_numpy(), matrix(queries["vector"])
        scores = products(wanted, rows, exact_integers)
        out_query, out_id, out_score = [], [], []
        for own, line in zip(asked, scores):
            allowed = np.flatnonzero(ids != own)
            values = line[allowed]
            if len(values) > k:
                floor = np.partition(values, len(values) - k)[len(values) - k]
                near = values >= floor
                allowed, values = allowed[near], values[near]
            top = np.argsort(-values, kind="stable")[:k]  # ids ascend, so ties keep the smaller id
            out_query.append(np.full(len(top), own))
            out_id.append(ids[allowed[top]])
            out_score.append(values[top])
        return pa.table({"query_id": np.concatenate(out_query), "vec_id": np.concatenate(out_id), "score": np.concatenate(out_score)})

    packed = index.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    asked = routes.withColumn("pack", F.pmod(F.xxhash64("query_id", F.lit("pack")), F.lit(packs)).cast("int"))
    keys = ["cell", "block", "pack"]
    return packed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(best, f"query_id long, vec_id long, score {kind}")


def products(queries: np.ndarray, rows: np.ndarray, exact_integers: bool) -> np.ndarray:
    """Inner products; of integers exactly, through doubles where these suffice."""
    if not exact_integers:
        # one fixed order of additions, so that equal vectors get equal scores in every block
        total = np.zeros((len(queries), len(rows)))
        for x, y in zip(queries.T, rows.T):
            total += np.multiply.outer(x, y)
        return total
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries.astype(np.int64) @ rows.T.astype(np.int64)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of every query over all blocks, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
