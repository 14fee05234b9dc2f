"""Exact top-k search by inner product with a vector-approximation file (Weber, Schek and Blott, 1998).

Each dimension is split into equal-frequency cells, and a vector is approximated by its cell indices. Scanning the
approximations gives bounds on each score. Exact vectors are then scored in descending order of upper bound, until no
remaining candidate can enter the top k. A distance is a negated score, so its lower bound is a score's upper bound.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.sources.scratch import materialize

_QUERIES_PER_SCAN = 32
# A task holds four 8-byte values per vector component in a block, for a total of at most 256 MB.
_BLOCK_COMPONENTS = 2**23
# Bounds are widened by this relative tolerance so that they stay valid despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ApproximationFile:
    """The materialized ``vec_id``, ``cells`` and ``vector`` of every row, and each dimension's cell boundaries.

    Each row also has a unique ``entry`` id, used to distribute rows across blocks even when they are duplicates.
    """

    rows: DataFrame
    marks: np.ndarray


def quantize_vectors(
    rows: DataFrame, vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to floor(scale * x).

    Drops rows with a null id or vector, a null or non-finite component, or a norm so large that a score could
    overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return rows.where(F.col("vec_id").isNotNull() & (squared_norm < 2.0**63)).select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_approximation_file(vectors: DataFrame, bits: int = 6) -> ApproximationFile:
    """Index the output of ``quantize_vectors`` with ``2 ** bits`` cells per dimension, split at global quantiles."""
    if not 1 <= bits <= 8:
        raise ValueError("A cell number has 1 to 8 bits")
    probabilities = [cell / 2**bits for cell in range(1, 2**bits)]
    quantiles = (
        vectors.select(F.posexplode("vector").alias("dimension", "value"))
        .groupBy("dimension")
        .agg(
            F.min("value"),
            F.percentile_approx("value", probabilities, 8 * 2**bits),
            F.max("value"),
        )
        .collect()
    )
    # Extend the outer cells so that the range covers 0, since shorter vectors are zero-padded.
    edges = [
        [min(low, 0), *inner, max(high, 0) + 1]
        for _, low, inner, high in sorted(quantiles)
    ]
    marks = np.array(edges, np.int64).reshape(-1, 2**bits + 1)

    @F.arrow_udf("binary")
    def assign_cells(column: pa.Array) -> pa.Array:
        matrix = _as_matrix(column, len(marks))
        cells = np.empty(matrix.shape, np.uint8)
        for dimension, dimension_marks in enumerate(marks):
            cells[:, dimension] = np.searchsorted(
                dimension_marks[1:-1], matrix[:, dimension], "right"
            )
        return pa.array(map(bytes, cells), pa.binary())

    rows = vectors.select("vec_id", assign_cells("vector").alias("cells"), "vector")
    return ApproximationFile(
        materialize(rows.withColumn("entry", F.monotonically_increasing_id())), marks
    )


def top_k(
    index: ApproximationFile, queries: DataFrame, k: int, block_rows: int = 32_768
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller ``vec_id``. Rows with the query's own id are excluded, and a query with fewer than ``k``
    candidates returns them all. Neither candidates nor queries are deduplicated. Vectors of different lengths are
    zero-padded. If either table is empty, so is the result.

    Both sides are partitioned into blocks of about ``block_rows`` rows, or fewer for high-dimensional vectors, and a
    task holds one block of each. Only the cell boundaries are collected or broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    marks = index.marks
    block_rows = min(block_rows, math.ceil(_BLOCK_COMPONENTS / max(len(marks), 1)))
    queries = materialize(
        queries.select(
            "vec_id", "vector", F.monotonically_increasing_id().alias("query")
        )
    )
    query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    index_blocks = max(math.ceil(index.rows.count() / block_rows), parallelism)

    def search_block(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        return _search(candidates, asking, marks, k)

    block_keys = ["index_block", "query_block"]
    index_df = index.rows.withColumn(
        block_keys[0], _assign_block(index_blocks, "entry")
    ).withColumn(block_keys[1], _explode_blocks(query_blocks))
    query_df = queries.withColumn(
        block_keys[0], _explode_blocks(index_blocks)
    ).withColumn(block_keys[1], _assign_block(query_blocks, "query"))
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        index_df.groupBy(*block_keys)
        .cogroup(query_df.groupBy(*block_keys))
        .applyInArrow(
            search_block, "query long, query_id long, vec_id long, score long"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _assign_block(num_blocks: int, number: str) -> Column:
    return F.pmod(F.xxhash64(number), F.lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width`` columns. Truncated components would only be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _search(
    candidates: pa.Table, asking: pa.Table, marks: np.ndarray, k: int
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(candidates) and len(asking):
        width = len(marks)
        ids = candidates["vec_id"].to_numpy()
        cells = np.frombuffer(
            b"".join(candidates["cells"].to_pylist()), np.uint8
        ).reshape(len(ids), width)
        low, high = marks[:, :-1], marks[:, 1:] - 1
        centres = ((low + high) / 2)[np.arange(width), cells]
        radii = ((high - low) / 2 + _ROUNDING_TOLERANCE * (np.abs(low) + np.abs(high)))[
            np.arange(width), cells
        ]
        exact = candidates["vector"].combine_chunks()
        for batch in asking.to_batches(_QUERIES_PER_SCAN):
            vectors = _as_matrix(batch["vector"], width)
            estimates = vectors.astype(float) @ centres.T
            errors = np.abs(vectors, dtype=float) @ radii.T
            for row, (query, query_id) in enumerate(
                zip(batch["query"].to_pylist(), batch["vec_id"].to_pylist())
            ):
                order, upper_bounds = _rank_candidates(
                    estimates[row], errors[row], ids != query_id, k
                )
                best, scores = _read_until_certain(
                    exact, ids, vectors[row], order, upper_bounds, k
                )
                results.append(
                    np.stack(np.broadcast_arrays(query, query_id, ids[best], scores))
                )
    return pa.table(
        dict(
            zip(
                ["query", "query_id", "vec_id", "score"],
                np.concatenate(results, axis=1),
            )
        )
    )


def _rank_candidates(
    estimate: np.ndarray, error: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Prune rows that can't reach the kth highest lower bound. Return the rest and their upper bounds, descending."""
    lower = np.where(eligible, estimate - error, -np.inf)
    upper = estimate + error
    threshold = np.partition(lower, -k)[-k] if len(lower) >= k else -np.inf
    rows = np.flatnonzero(eligible & (upper >= threshold))
    rows = rows[np.argsort(-upper[rows])]
    return rows, upper[rows]


def _read_until_certain(
    exact: pa.Array,
    ids: np.ndarray,
    query: np.ndarray,
    order: np.ndarray,
    ceilings: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k rows and exact scores. Each step doubles the number of vectors read, so many ties stay cheap."""
    best = order[:0]
    scores = np.empty(0, np.int64)
    offset = 0
    while offset < len(order) and (len(best) < k or ceilings[offset] >= scores[-1]):
        rows = order[offset : offset + max(offset, k)]
        best = np.append(best, rows)
        scores = np.append(scores, _as_matrix(exact.take(rows), len(query)) @ query)
        top_indices = np.lexsort((ids[best], -scores))[:k]
        best = best[top_indices]
        scores = scores[top_indices]
        offset = offset + len(rows)
    return best, scores
