"""Detect benchmark contamination using greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Each short word n-gram in the benchmark is a seed. Documents are joined to the seeds map-side, and a document that
shares enough seeds with an item is tiled against it: the longest common runs are marked first, and tiles never overlap.
Coverage, the fraction of the item's words in tiles, is independent of tile order, so reordered passages are detected.
A single long tile also counts as a match, which detects excerpts from long items.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.llm.arrays import (
    Ragged,
    count_keys,
    find_sorted,
    index_ranges,
    is_run_start,
    rolling_hashes,
)
from centavo.llm.selection import KeySet
from centavo.llm.texts import hash_strings, map_texts, split_words
from centavo.operators.skew import lookup_join
from centavo.operators.unions import union_all
from centavo.sources.scratch import materialize

_TILE = pa.struct({"start": pa.int64(), "item_start": pa.int64(), "words": pa.int64()})
_MATCH = pa.struct(
    {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE)}
)

# Benchmark frequency thresholds above which a seed is boilerplate. Each item uses the lowest one that loses no matches.
_SEED_FREQUENCY_LEVELS = (8, 64, 512, 4096)

Tile = tuple[int, int, int]
Match = tuple[int | None, float, list[Tile]]


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for matching documents to benchmark items.

    A document matches an item if tiles of at least ``min_words`` words cover ``min_coverage`` of the item's words, or
    if any tile has at least ``long_words`` words, regardless of coverage.

    The benchmark is sent to tasks in shards of about ``part_bytes`` bytes. Documents are scanned once per shard and
    are never shuffled.
    """

    min_words: int = 4
    min_coverage: float = 0.5
    part_bytes: int = 2**24
    long_words: int = 13

    def __post_init__(self) -> None:
        if min(self.min_words, self.long_words) < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "A tile needs a word, and the coverage must be above 0 and at most 1"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``item_id``, ``coverage`` and ``tiles`` for each matching (document, item) pair.

    Words are runs of letters, marks and digits, compared case-insensitively. Tile offsets and lengths are in words.
    ``row_key`` distinguishes rows with duplicate or null ids. Texts are never truncated. Null or empty texts, and items
    shorter than the minimum tile length, never match. Duplicate rows in ``docs`` each produce their own matches, while
    benchmark items are deduplicated. Other columns are ignored. The result is empty if either input is empty.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1)
        / config.part_bytes
    )

    def match_shard(shard_id: int) -> DataFrame:
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        ).toArrow()
        seed_index = _SeedIndex(
            shard["item_id"].to_pylist(), shard["text"].combine_chunks(), config
        )
        matches = map_texts(seed_index.match_texts, F.col("text"), pa.list_(_MATCH))
        return materialize(
            docs.select("doc_id", _row_key().alias("row_key"), F.inline(matches))
        )

    return union_all(map(match_shard, range(n_shards)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, and the best match's ``item_id`` and ``coverage`` for every row.

    Coverage ties are broken by the smallest item id. Uncontaminated rows have a null item id and a coverage of 0. Edge
    cases are handled as in ``find_benchmark_matches``.
    """
    best = F.min(F.struct(-F.col("coverage"), "item_id", "coverage")).alias("best")
    best_matches = (
        find_benchmark_matches(docs, benchmark, config).groupBy("row_key").agg(best)
    )
    doc_keys = materialize(docs.select("doc_id", _row_key().alias("row_key")))
    return lookup_join(doc_keys, best_matches, ["row_key"]).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``, preserving all columns."""
    return KeySet(
        find_benchmark_matches(docs, benchmark, config).select("row_key")
    ).drop(docs, _row_key())


def greedy_tiles(text: np.ndarray, item: np.ndarray, min_words: int) -> list[Tile]:
    """Tile two sequences of word hashes and return (text start, item start, length) tuples, longest first.

    The search length starts high and is halved whenever the sequences share no unmarked run of that length. Length
    ties are broken by the earliest position in the item, then in the text.
    """
    text_unmarked = np.ones(len(text), bool)
    item_unmarked = np.ones(len(item), bool)
    tiles: list[Tile] = []
    search_length = min(len(text), len(item))
    while search_length >= min_words and np.count_nonzero(item_unmarked) >= min_words:
        if not (
            runs := _find_common_runs(
                text, text_unmarked, item, item_unmarked, search_length
            )
        ):
            search_length = (
                max(search_length // 2, min_words) if search_length > min_words else 0
            )
            continue
        max_length = max(length for _, _, length in runs)
        for start, item_start, length in runs:
            text_mask = text_unmarked[start : start + length]
            item_mask = item_unmarked[item_start : item_start + length]
            if length == max_length and item_mask.all() and text_mask.all():
                text_mask[:] = item_mask[:] = False
                tiles.append((start, item_start, length))
    return tiles


def _find_seeded_tiles(
    text: np.ndarray, seed_starts: np.ndarray, item: np.ndarray, min_words: int
) -> list[Tile]:
    """Compute the same tiles as ``greedy_tiles``, using the positions of the item's seeds in the text.

    Every word in a tile is covered by a seed, so each gap between seeds is collapsed to a single zero, which matches
    nothing. This avoids rescanning the full text for every item when a document quotes an entire benchmark.
    """
    positions = np.unique(seed_starts[:, None] + np.arange(min_words))
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    excerpt, positions = np.insert(text[positions], gaps, 0), np.insert(
        positions, gaps, -1
    )
    return [
        (int(positions[start]), *rest)
        for start, *rest in greedy_tiles(excerpt, item, min_words)
    ]


def _find_common_runs(
    text: np.ndarray,
    text_unmarked: np.ndarray,
    item: np.ndarray,
    item_unmarked: np.ndarray,
    min_length: int,
) -> list[Tile]:
    """Find all maximal unmarked common runs of at least ``min_length`` words using Karp-Rabin hashes."""
    starts, hashes = _hash_unmarked_windows(text, text_unmarked, min_length)
    item_starts, item_hashes = _hash_unmarked_windows(item, item_unmarked, min_length)
    is_shared = np.isin(hashes, item_hashes)
    starts_by_hash = defaultdict(list)
    for window_hash, start in zip(
        hashes[is_shared].tolist(), starts[is_shared].tolist()
    ):
        starts_by_hash[window_hash].append(start)

    runs = []
    for window_hash, item_start in zip(item_hashes.tolist(), item_starts.tolist()):
        for start in starts_by_hash.get(window_hash, ()):
            prev_unmarked = (
                start
                and item_start
                and text_unmarked[start - 1]
                and item_unmarked[item_start - 1]
            )
            if prev_unmarked and text[start - 1] == item[item_start - 1]:
                continue
            max_length = min(len(text) - start, len(item) - item_start)
            text_span = slice(start, start + max_length)
            item_span = slice(item_start, item_start + max_length)
            is_match = (
                (text[text_span] == item[item_span])
                & text_unmarked[text_span]
                & item_unmarked[item_span]
            )
            if (
                length := max_length if is_match.all() else int(is_match.argmin())
            ) >= min_length:
                runs.append((start, item_start, length))
    return runs


def _hash_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and rolling hash of each fully unmarked window. Runtime is independent of ``width``."""
    base, n_words = 0x9E3779B97F4A7C15, len(words)
    powers, inverses = (
        np.cumprod(np.full(n_words, pow(base, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_hashes = np.insert(np.cumsum(words * powers), 0, 0)
    marked_counts = np.insert(np.cumsum(~unmarked), 0, 0)
    starts = np.flatnonzero(marked_counts[width:] == marked_counts[:-width])
    return (
        starts,
        (prefix_hashes[starts + width] - prefix_hashes[starts]) * inverses[starts],
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _hash_normalized_words(texts: pa.Array) -> Ragged:
    """Hash each normalized word. Only the distinct whitespace-delimited tokens need to be normalized."""
    tokens, token_vocab = split_words(texts)
    words, word_vocab = split_words(
        pc.replace_substring_regex(pc.utf8_lower(token_vocab), r"[^\pL\pM\pN]+", " ")
    )
    hashes_by_token = Ragged(
        hash_strings(word_vocab)[words.values], words.offsets
    ).take(tokens.values)
    return Ragged(hashes_by_token.values, hashes_by_token.offsets[tokens.offsets])


class _SeedIndex:
    """Inverted index from seeds to candidate items for one benchmark shard.

    Boilerplate such as "which of the following" would make most items candidates for most documents. These seeds are
    therefore not indexed for items that boilerplate alone can't match: any matching document also has a rarer seed.
    """

    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, config: TilingConfig
    ):
        self._item_ids = item_ids
        self._items = _hash_normalized_words(texts)
        self._tiling = config
        counts = np.maximum(self._items.sizes - config.min_words + 1, 0)
        hashes = rolling_hashes(self._items.values, config.min_words)[
            index_ranges(self._items.offsets[:-1], counts)
        ]
        self._seeds, seeds, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self._item_seeds = Ragged.of_sizes(seeds.astype(np.int32), counts)
        item_indices = self._item_seeds.owners().astype(np.int32)
        is_indexed = np.ones(len(seeds), bool)
        for threshold in _SEED_FREQUENCY_LEVELS:
            matches_boilerplate = self._covered_enough(
                np.arange(len(counts)), np.flatnonzero(frequencies > threshold)
            )
            is_indexed &= (frequencies[seeds] <= threshold) | matches_boilerplate[
                item_indices
            ]
        posting_counts = np.bincount(seeds[is_indexed], minlength=len(frequencies))
        self._called_items = Ragged.of_sizes(
            item_indices[is_indexed][np.argsort(seeds[is_indexed])], posting_counts
        )
        # Prefilter on the leading hash bits to reject nearly all document windows without a binary search.
        self._shift = 64 - min(len(seeds).bit_length() + 6, 24)
        self._leading = np.zeros(2 ** (64 - self._shift), bool)
        self._leading[self._seeds >> self._shift] = True

    def match_texts(self, texts: pa.Array) -> pa.Array:
        words = _hash_normalized_words(texts)
        width = self._tiling.min_words
        window_hashes = rolling_hashes(words.values, width)
        starts = np.flatnonzero(
            self._leading[(window_hashes >> self._shift).view(np.int64)]
        )
        seeds = np.searchsorted(self._seeds, window_hashes[starts]).clip(
            max=len(self._seeds) - 1
        )
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        is_hit = (self._seeds[seeds] == window_hashes[starts]) & (
            starts + width <= words.offsets[rows + 1]
        )
        rows, seeds, starts = (
            rows[is_hit],
            seeds[is_hit],
            (starts - words.offsets[rows])[is_hit],
        )
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for first, end in pairwise([*np.flatnonzero(is_run_start(rows)), len(rows)]):
            matches[rows[first]] = list(
                self._match_text(
                    words[rows[first]], seeds[first:end], starts[first:end]
                )
            )
        return pa.array(matches, pa.list_(_MATCH))

    def _match_text(
        self, text: np.ndarray, found: np.ndarray, starts: np.ndarray
    ) -> Iterator[Match]:
        """Look up candidates for the seeds ``found`` at ``starts``, tile those that can match, and yield the matches."""
        seeds, counts = count_keys(found)
        starts_by_seed = Ragged.of_sizes(starts[np.argsort(found)], counts)
        candidates = np.unique(self._called_items.take(seeds).values)
        for item in candidates[self._covered_enough(candidates, seeds)]:
            seed_indices = np.unique(find_sorted(seeds, self._item_seeds[item]))
            seed_starts = starts_by_seed.take(seed_indices[seed_indices >= 0]).values
            tiles = _find_seeded_tiles(
                text, seed_starts, self._items[item], self._tiling.min_words
            )
            lengths = [length for _, _, length in tiles]
            coverage = sum(lengths) / len(self._items[item])
            if (
                coverage >= self._tiling.min_coverage
                or max(lengths, default=0) >= self._tiling.long_words
            ):
                yield self._item_ids[item], coverage, tiles

    def _covered_enough(self, items: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Check whether ``seeds`` meet the coverage or long-tile threshold for each item.

        ``items`` must be sorted in ascending order. Seed coverage is an upper bound on tile coverage.
        """
        width = self._tiling.min_words
        item_seeds = self._item_seeds.take(items)
        positions = Ragged(
            index_ranges(self._items.offsets[items], item_seeds.sizes),
            item_seeds.offsets,
        )
        hits = positions.where(np.isin(item_seeds.values, seeds))
        n_covered = hits.sums(
            np.diff(hits.values, append=len(self._items.values)).clip(max=width)
        )
        # Number of consecutive seeds required for a long tile.
        min_run = max(self._tiling.long_words - width + 1, 1)
        hits_in_window = np.searchsorted(
            hits.values, hits.values + min_run
        ) - np.arange(len(hits.values))
        has_long_run = hits.sums(hits_in_window == min_run) > 0
        return has_long_run | (
            n_covered / np.maximum(item_seeds.sizes + width - 1, 1)
            >= self._tiling.min_coverage
        )
