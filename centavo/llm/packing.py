"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

The algorithm counts open sequences by gap (remaining capacity) and places each piece to minimize the sum of the
squared counts. This keeps gaps of every size available, so later pieces can find an exact fit.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.llm.arrays import Ragged, index_ranges, sizes_to_offsets, is_run_start
from centavo.llm.texts import cache_per_worker, text_chunks
from centavo.llm.tokens import Encoder, Vocabulary, as_binary
from centavo.operators.unions import union_all
from centavo.sources.scratch import materialize

# Number of pools (N) merged for repacking. Each forwards about 1/N of its pieces, which keeps pool sizes stable.
_MERGED_POOLS = 8


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only a document's last piece can be shorter than
    ``capacity``. A null or empty text produces one piece containing only the end token. Duplicate rows and rows with
    a null id are preserved. Other columns are ignored.
    """
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(vocabulary))

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            token_ids = get_encoder().encode(chunk["text"])
            counts = -(-token_ids.sizes // capacity)
            row_indices = np.repeat(np.arange(len(token_ids)), counts)
            piece_indices = index_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(
                token_ids.sizes[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": as_binary(Ragged.of_sizes(token_ids.values, lengths)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def estimate_piece_count(docs: DataFrame, capacity: int = 2048) -> int:
    """Estimate an upper bound on the piece count from byte lengths, since a token rarely covers less than a byte."""
    return (
        docs.agg(
            F.sum(F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / capacity) + 1)
        ).first()[0]
        or 0
    )


def pack_pieces(
    pieces: DataFrame, n_pieces: int, capacity: int = 2048, pool_pieces: int = 8_000
) -> DataFrame:
    """Pack pieces contiguously into a small number of sequences, adding ``sequence_id`` and ``offset`` columns.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and all others pass through. Ties in length are broken by ``doc_id`` and ``piece``.
    Duplicate rows are all packed, and empty input produces empty output.

    A single shuffle hash-partitions the pieces into pools of about ``pool_pieces``, and each task packs one pool at a
    time. ``n_pieces`` only determines the number of pools, so an estimate is enough and avoids tokenizing twice.

    The least-filled sequences from several pools are then repacked together, repeating until one pool remains, so
    that each pool does not leave its own underfilled sequences. Repacking never increases the sequence count.
    """
    n_pools = max(math.ceil(n_pieces / pool_pieces), 1)
    # Hashing the input partition id spreads duplicate rows across pools and is stable across task retries.
    pool_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length", F.spark_partition_id()), F.lit(n_pools)
    )

    input_row = F.struct("*").alias("row")
    pending = pieces.select(
        input_row, "doc_id", "piece", "length", pool_id.alias("pool")
    )
    passthrough_cols = pending.columns

    def pack_pool(pool: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            pool,
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")],
        )
        lengths = pool["length"].take(order).to_numpy()
        inverse_order = np.argsort(order)
        assignments = pack_lengths(lengths, capacity)
        if "sequence_id" in pool.column_names:
            existing_ids, previous_assignments = np.unique(
                pool["sequence_id"].take(order).to_numpy(), return_inverse=True
            )
            assignments = (
                assignments
                if assignments.max() < len(existing_ids)
                else previous_assignments
            )
            sequence_ids = existing_ids[assignments]
        else:
            sequence_ids = assignments * n_pools + pool["pool"][0].as_py()
        offsets = _offsets_in_sequences(assignments, lengths)
        needs_repack = _in_underfilled_sequences(assignments, lengths, capacity)
        new_cols = {
            "sequence_id": sequence_ids[inverse_order],
            "offset": offsets[inverse_order],
            "loose": needs_repack[inverse_order],
        }
        return pa.table({name: pool[name] for name in passthrough_cols} | new_cols)

    def pack_pools(df: DataFrame) -> DataFrame:
        schema = (
            df.select(passthrough_cols)
            .schema.add("sequence_id", "long")
            .add("offset", "long")
            .add("loose", "boolean")
        )
        return df.groupBy("pool").applyInArrow(pack_pool, schema)

    finalized, n_remaining_pools = [], n_pools
    while n_remaining_pools > 1:
        packed = materialize(pack_pools(pending))
        finalized.append(packed.where("NOT loose"))
        n_remaining_pools = math.ceil(n_remaining_pools / _MERGED_POOLS)
        pending = packed.where("loose").withColumn(
            "pool", F.col("pool") % n_remaining_pools
        )
    finalized.append(pack_pools(pending))
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return union_all(finalized).select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in offset order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the sequence index assigned to each length.

    Sum-of-squares packing leaves gaps open at the end of the input, so sequences with an above-average gap are
    repacked together until the sequence count stops decreasing.
    """
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"Every piece must have a length of 1 to {capacity}")
    assignments = np.arange(len(lengths))
    pending = np.arange(len(lengths))
    while len(pending):
        new_assignments = pack_sum_of_squares(lengths[pending], capacity)
        if new_assignments.max() + 1 >= len(np.unique(assignments[pending])):
            break
        assignments[pending] = assignments.max() + 1 + new_assignments
        used_capacity = np.bincount(new_assignments, lengths[pending])
        pending = pending[used_capacity[new_assignments] < used_capacity.mean()]
    return np.unique(assignments, return_inverse=True)[1]


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length to a sequence in input order using the sum-of-squares rule, breaking ties by best fit."""
    open_counts = np.zeros(capacity + 1, np.int32)
    open_sequences: list[list[int]] = [[] for _ in range(capacity + 1)]
    assignments, n_sequences = [], 0
    for length in lengths.tolist():
        gaps = np.append(np.flatnonzero(open_counts[length:] > 0) + length, capacity)
        # Decrementing a count n changes the sum by 1 - 2n, incrementing by 2n + 1. Full and new sequences are excluded.
        remove_cost = 1 - 2 * open_counts[gaps]
        add_cost = 2 * open_counts[gaps - length] + 1
        gap = int(
            gaps[
                np.argmin((gaps < capacity) * remove_cost + (gaps > length) * add_cost)
            ]
        )
        if gap == capacity:
            sequence = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence = open_sequences[gap].pop()
            open_counts[gap] -= 1
        if gap > length:
            open_sequences[gap - length].append(sequence)
            open_counts[gap - length] += 1
        assignments.append(sequence)
    return np.array(assignments, np.int64)


def _in_underfilled_sequences(
    assignments: np.ndarray, lengths: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a mask of the pieces to repack: those in the pool's underfilled sequences with the largest gaps."""
    used_capacity = np.bincount(assignments, lengths)
    order = np.argsort(used_capacity, kind="stable")
    least_filled = order[
        sizes_to_offsets(np.bincount(assignments)[order])[:-1]
        < len(assignments) / _MERGED_POOLS
    ]
    return np.isin(assignments, least_filled[used_capacity[least_filled] < capacity])


def _offsets_in_sequences(assignments: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(assignments, kind="stable")
    global_offsets = sizes_to_offsets(lengths[order])[:-1]
    offsets = np.empty(len(order), np.int64)
    offsets[order] = global_offsets - np.maximum.accumulate(
        np.where(is_run_start(assignments[order]), global_offsets, 0)
    )
    return offsets
