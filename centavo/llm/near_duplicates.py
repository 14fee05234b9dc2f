"""Near-duplicate detection using LSH banding of min-max signatures, with verification on the full shingle sets.

1. Sketch every text in a single scan and deduplicate identical shingle sets, keeping the smallest ``doc_id``.
2. Use the smallest ``doc_id`` in each bucket as its pivot. Buckets that share a pivot form its neighbourhood, so every
   candidate pair falls in some neighbourhood, and a document belongs to few of them however many bands it shares.
3. Compare neighbourhoods in tiles of bounded size. Each tile emits a spanning forest rather than every link.
   Oversized neighbourhoods are split into tiles that each include the pivot, connecting a large group in linear time.
4. Compare members outside an oversized neighbourhood's largest component with the other members, pruning pairs whose
   unique shingle counts rule out a link. No candidate pair that could match is skipped.

Bucket and pivot aggregates are materialized before being joined back. Both sides of the join then read directly from
a shuffle, which lets adaptive query execution split a skewed key across tasks.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.llm.arrays import (
    Ragged,
    count_keys,
    is_run_start,
    to_struct_array,
    preaggregate_counts,
)
from centavo.llm.selection import KeySet
from centavo.llm.shingles import (
    SimilarityConfig,
    band_keys,
    find_component_roots,
    build_shingle_sets,
)
from centavo.llm.texts import map_texts, text_chunks
from centavo.operators.bloom import apply_bloom_filter
from centavo.operators.components import connected_components
from centavo.operators.skew import HotKeys, lookup_join
from centavo.sources.scratch import materialize

# Minimum document weight in shingles, which bounds the number of documents per tile.
_MIN_WEIGHT = 512
# The final step replicates each text to every other block in its neighbourhood, so it benefits from larger blocks.
_LARGE_BLOCK_TILES = 2
_STRIPE_SHINGLES = 2**21
# Bit flags for member traits. Two members that share a flag do not need to be compared.
_DISTINCTIVE, _JOINED, _TRAIT_SETS = 1, 2, 4


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 2**16,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Null and empty texts have no shingles and never match. Texts are never truncated. Rows that share an id are all
    returned and are treated as one document with the links of all their texts. Rows with a null id never match, have
    no component and are kept. Other columns are ignored, and empty input produces empty output. ``tile_shingles``
    controls the size of each unit of work and does not affect the groups.
    """
    sketches = _compute_sketches(docs, similarity)
    components = _find_components(docs, sketches, similarity, tile_shingles)
    is_kept = _component_id().eqNullSafe(F.col("doc_id")).alias("kept")
    labelled = sketches.join(components, "doc_id", "left")
    return labelled.select(
        "doc_id", "n_shingles", _component_id().alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 2**16,
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all columns, deduplicated by id and text."""
    sketches = _compute_sketches(docs, similarity)
    components = _find_components(docs, sketches, similarity, tile_shingles)
    near_duplicate_ids = KeySet(
        materialize(
            components.where(F.col("doc_id") != F.col("component")).select("doc_id")
        )
    )
    retained_docs = near_duplicate_ids.drop(docs, "doc_id")
    row_counts = sketches.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    if not (
        repeated_ids := KeySet(
            materialize(row_counts.where(F.col("count") > 1).select("doc_id"))
        )
    ):
        return retained_docs
    deduplicated = repeated_ids.keep(retained_docs, "doc_id").dropDuplicates(
        ["doc_id", "text"]
    )
    return repeated_ids.drop(retained_docs, "doc_id").union(deduplicated)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.words)
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
        return to_struct_array(
            n_shingles=shingle_sets.sizes,
            fingerprint=fingerprints,
            bands=band_keys(shingle_sets, similarity).to_arrow(),
        )

    sketch = map_texts(
        sketch_batch,
        F.col("text"),
        "n_shingles long, fingerprint binary, bands array<long>",
    )
    return materialize(
        docs.select(F.col("doc_id").cast("long"), sketch.alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )


def _find_components(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return the connected ``component`` of each ``doc_id`` that has at least one link."""
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    by_fingerprint = valid_sketches.groupBy("fingerprint", "n_shingles", "bands")
    distinct_sets = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    exact_links = _link_exact_duplicates(valid_sketches, distinct_sets)

    members = _build_neighbourhoods(distinct_sets)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = materialize(
        KeySet(members.select("doc_id")).keep(texts, "doc_id").distinct()
    )
    tile_count = F.least(F.ceil(F.sum("weight") / tile_shingles), F.count("*") - 1)
    oversized = materialize(
        members.groupBy("pivot")
        .agg(tile_count.alias("tiles"))
        .where(F.col("tiles") > 1)
    )
    components = _components_from_links(
        _confirmed_links(
            _build_pivot_tiles(members, oversized), texts, similarity
        ).union(exact_links)
    )

    if n_oversized_tiles := oversized.agg(F.sum("tiles")).first()[0]:
        members = materialize(
            members.join(oversized, "pivot", "left_semi").join(
                components, "doc_id", "left"
            )
        )
        texts = KeySet(members.select("doc_id")).keep(texts, "doc_id")
        n_stripes = math.ceil(n_oversized_tiles * tile_shingles / _STRIPE_SHINGLES)
        candidates = (
            members.join(
                _compute_uniqueness(texts, sketches, similarity, n_stripes),
                "doc_id",
                "left",
            )
            .fillna(False, ["hopeless", "distinctive"])
            .where(~F.col("hopeless"))
            .withColumn("component", _component_id())
        )
        tiles = _build_residual_tiles(
            materialize(candidates), _LARGE_BLOCK_TILES * tile_shingles
        )
        components = _components_from_links(
            _confirmed_links(tiles, texts, similarity).union(components)
        )
    return components


def _link_exact_duplicates(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Link each document to the smallest id with the same shingle set. Hot keys are salted using exact counts."""
    canonical_ids = distinct_sets.where(F.col("copies") > 1).select(
        "fingerprint", F.col("doc_id").alias("linked_id")
    )
    hot_keys = HotKeys.counted(distinct_sets, ["fingerprint"], "copies")
    return lookup_join(
        sketches.select("fingerprint", "doc_id"),
        canonical_ids,
        ["fingerprint"],
        "inner",
        hot_keys,
    ).drop("fingerprint")


def _components_from_links(links: DataFrame) -> DataFrame:
    return connected_components(links, "doc_id", "linked_id").withColumnRenamed(
        "node", "doc_id"
    )


def _component_id() -> Column:
    return F.coalesce("component", "doc_id")


def _build_neighbourhoods(distinct_sets: DataFrame) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and ``weight`` for each neighbourhood member, including the pivot itself."""
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    buckets = distinct_sets.select("doc_id", weight, F.explode("bands").alias("bucket"))
    id_bounds = buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    pivots = materialize(id_bounds.where(F.col("pivot") < F.col("last")).drop("last"))
    members = apply_bloom_filter(buckets, pivots, ["bucket"]).join(pivots, "bucket")
    return materialize(members.select("pivot", "doc_id", "weight").distinct())


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _build_pivot_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    n_tiles = F.coalesce("tiles", F.lit(1))
    tile_indices = F.when(
        F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), n_tiles - 1)
    )
    return (
        members.join(oversized, "pivot", "left")
        .withColumn(
            "number", F.explode(tile_indices.otherwise(F.array(_assign_block(n_tiles))))
        )
        .select(F.xxhash64("pivot", "number").alias("tile"), "doc_id")
    )


def _build_residual_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build a tile for each pair of blocks in a neighbourhood, skipping pairs that share a trait.

    Two members of the heaviest component are already connected, and two ``distinctive`` members cannot match.
    """
    traits = F.col("traits")
    other_traits = F.col("other_traits")
    is_distinctive = F.col("distinctive").cast("int")
    in_heaviest = (F.col("component") == F.col("heaviest")).cast("int")
    # All members of a block have the same traits, which are encoded in the low bits of the block id.
    block_id = _TRAIT_SETS * _assign_block(F.col("blocks")[traits]) + traits
    other_block_ids = F.sequence(
        other_traits, _TRAIT_SETS * F.col("other_blocks") - 1, F.lit(_TRAIT_SETS)
    )
    return (
        members.join(_block_counts(members, block_shingles), "pivot")
        .withColumn("traits", _DISTINCTIVE * is_distinctive + _JOINED * in_heaviest)
        .select(
            "*",
            block_id.alias("own"),
            F.posexplode("blocks").alias("other_traits", "other_blocks"),
        )
        .where((traits.bitwiseAND(other_traits) == 0) & (F.col("other_blocks") > 0))
        .withColumn("other", F.explode(other_block_ids))
        .where(F.col("own") != F.col("other"))
        .select(
            F.xxhash64(
                "pivot", F.least("own", "other"), F.greatest("own", "other")
            ).alias("tile"),
            "doc_id",
        )
    )


def _block_counts(members: DataFrame, block_shingles: int) -> DataFrame:
    """For each ``pivot`` with multiple components, return the ``heaviest`` and the count of ``blocks`` per trait set."""
    weight = F.least("weight", F.lit(block_shingles))
    is_distinctive = F.col("distinctive").cast("int")
    weight_cols = {
        "typical_weight": weight * (1 - is_distinctive),
        "distinctive_weight": weight * is_distinctive,
    }
    heaviest = F.max(F.struct("weight", "component", *weight_cols))
    trait_weights = [
        *(F.sum(name) - heaviest[name] for name in weight_cols),
        *(heaviest[name] for name in weight_cols),
    ]
    return materialize(
        members.groupBy("pivot", "component")
        .agg(
            F.sum(weight).alias("weight"),
            *(F.sum(column).alias(name) for name, column in weight_cols.items()),
        )
        .groupBy("pivot")
        .agg(
            F.count("*").alias("components"),
            heaviest["component"].alias("heaviest"),
            F.array(*(F.ceil(total / block_shingles) for total in trait_weights)).alias(
                "blocks"
            ),
        )
        .where(F.col("components") > 1)
    )


def _confirmed_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link each document to the smallest id in its connected component within each ``tile``."""

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in _rebatch_by_key(text_chunks(batches), "tile"):
            ids, shingle_sets = batch["doc_id"].to_numpy(), build_shingle_sets(
                batch["text"], similarity.words
            )
            roots = np.concatenate(
                [
                    indices[
                        find_component_roots(
                            shingle_sets.take(indices), similarity.percent
                        )
                    ]
                    for indices in groups
                ]
            )
            yield pa.record_batch({"doc_id": ids, "linked_id": ids[roots]}).filter(
                ids != ids[roots]
            )

    partitioned = (
        tiles.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return partitioned.mapInArrow(compare_tiles, "doc_id long, linked_id long")


def _compute_uniqueness(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, n_stripes: int
) -> DataFrame:
    """Compute pruning flags for each ``doc_id`` from the number of its shingles found in no other row of ``texts``.

    Two documents with similarity t share at least a fraction t of each one's shingles, and 2t / (1 + t) of the smaller
    one's. A document whose overlap with all others combined is below the first bound cannot match and is flagged
    ``hopeless``. One below the second bound is ``distinctive`` and cannot match another distinctive document. This
    prunes buckets filled by boilerplate or templated text, at a cost linear in the size of their documents.

    Shingles are deduplicated within each chunk of texts and hash-partitioned into ``n_stripes`` stripes.
    """

    def deduplicate_shingles(
        shingles: np.ndarray, is_unique: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(shingles)
        run_starts = np.flatnonzero(is_run_start(shingles[order]))
        return (
            order[run_starts],
            (np.diff(run_starts, append=len(order)) == 1)
            & is_unique[order[run_starts]],
        )

    def partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingle_sets = build_shingle_sets(chunk["text"], similarity.words)
            indices, is_unique = deduplicate_shingles(
                shingle_sets.values, np.ones(len(shingle_sets.values), bool)
            )
            shingles = shingle_sets.values[indices].view(np.int64)
            doc_ids = chunk["doc_id"].to_numpy()[shingle_sets.owners()[indices]]
            stripe_ids, counts = count_keys(shingles % n_stripes)
            order = np.argsort(shingles % n_stripes)
            columns = {"shingles": shingles, "doc_ids": doc_ids, "alone": is_unique}
            list_columns = {
                name: Ragged.of_sizes(values[order], counts).to_arrow()
                for name, values in columns.items()
            }
            yield pa.record_batch({"stripe": stripe_ids, **list_columns})

    def count_unique_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch, _ in _rebatch_by_key(batches, "stripe"):
            shingles, doc_ids, is_unique = (
                column.flatten().to_numpy(zero_copy_only=False)
                for column in batch.columns[1:]
            )
            indices, is_unique = deduplicate_shingles(shingles, is_unique)
            yield count_keys(doc_ids[indices[is_unique]])

    unique_counts = (
        texts.mapInArrow(
            partition_shingles,
            "stripe long, shingles array<long>, doc_ids array<long>, alone array<boolean>",
        )
        .repartition("stripe")
        .sortWithinPartitions("stripe")
        .mapInArrow(
            lambda batches: preaggregate_counts(count_unique_shingles(batches)),
            "key long, count long",
        )
        .groupBy(F.col("key").alias("doc_id"))
        .agg(F.sum("count").alias("own"))
    )
    # When several texts share an id, the bounds must hold for each of them.
    sizes = sketches.groupBy("doc_id").agg(
        F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("least")
    )
    n_shared = F.col("total") - F.col("own")
    scaled_threshold = similarity.percent * F.col("least")
    return unique_counts.join(sizes, "doc_id").select(
        "doc_id",
        (100 * n_shared < scaled_threshold).alias("hopeless"),
        ((100 + similarity.percent) * n_shared < 2 * scaled_threshold).alias(
            "distinctive"
        ),
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rebatch input sorted by ``key`` so no group spans batches. Yield each batch with its row indices per group."""

    def concat_and_group(
        buffer: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[np.ndarray]]:
        combined = pa.concat_batches(buffer)
        boundaries = [
            *np.flatnonzero(is_run_start(combined[key].to_numpy())),
            len(combined),
        ]
        return combined, [np.arange(start, end) for start, end in pairwise(boundaries)]

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[-1]):
            yield concat_and_group([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield concat_and_group(buffer)
