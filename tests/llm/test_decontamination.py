"""Tests for decontamination, using a reference greedy string tiling algorithm and injected benchmark passages."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from centavo.llm import decontamination, queries
from centavo.llm.arrays import mix64
from centavo.llm.decontamination import (
    TilingConfig,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    greedy_tiles,
)
from tests.llm.corpus import (
    LONG_DOC_ID,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_ITEM = [f"w{i}" for i in range(20)]


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def reference_tiles(text, item, min_words):
    text, item, tiles = list(text), list(item), []
    while True:
        runs = []
        for item_start, start in product(range(len(item)), range(len(text))):
            is_match = [
                left == right is not None
                for left, right in zip(text[start:], item[item_start:])
            ]
            runs.append((start, item_start, [*is_match, False].index(False)))
        start, item_start, n_words = max(runs, key=lambda run: run[2])
        if n_words < min_words:
            return tiles
        text[start : start + n_words] = item[item_start : item_start + n_words] = [
            None
        ] * n_words
        tiles.append((start, item_start, n_words))


@pytest.mark.parametrize("min_words", [1, 2, 4])
def test_greedy_tiles_matches_reference(min_words):
    rng = np.random.default_rng(0)
    for _ in range(100):
        text, item = (
            mix64(rng.integers(1, 4, rng.integers(1, size), np.uint64))
            for size in (40, 25)
        )
        assert greedy_tiles(text, item, min_words) == reference_tiles(
            text.tolist(), item.tolist(), min_words
        )


def build_seed_index(items, config):
    return decontamination._SeedIndex(
        list(range(len(items))), pa.array(map(" ".join, items)), config
    )


@pytest.mark.parametrize("min_words, min_coverage", [(1, 0.9), (2, 0.7), (4, 0.5)])
def test_seed_index_matches_brute_force_tiling(min_words, min_coverage):
    rng = np.random.default_rng(0)
    items, texts = (
        [rng.geometric(0.5, rng.integers(1, size)) for _ in range(60)]
        for size in (16, 40)
    )
    index = build_seed_index(
        [map(str, item) for item in items], TilingConfig(min_words, min_coverage)
    )
    results = index.match_texts(
        pa.array(" ".join(map(str, text)) for text in texts)
    ).to_pylist()
    for text, matches in zip(texts, results):
        tilings = [
            greedy_tiles(
                mix64(text.astype(np.uint64)), mix64(item.astype(np.uint64)), min_words
            )
            for item in items
        ]
        coverages = [
            sum(n_words for _, _, n_words in tiles) / len(item)
            for tiles, item in zip(tilings, items)
        ]
        expected = [
            (item_id, coverage)
            for item_id, coverage in enumerate(coverages)
            if coverage >= min_coverage
        ]
        assert [(match["item_id"], match["coverage"]) for match in matches] == expected
        for match in matches:
            assert [tuple(tile.values()) for tile in match["tiles"]] == tilings[
                match["item_id"]
            ]
    assert 100 < sum(map(len, results)) < 3000


def test_common_phrase_only_yields_candidates_it_mostly_covers(monkeypatch):
    phrase = "which of the following is true".split()
    index = build_seed_index(
        [
            *([*phrase, generate_text(seed, 20)] for seed in range(600)),
            [*phrase, "today"],
        ],
        TilingConfig(),
    )
    candidate_counts = []
    covered_enough = index._covered_enough
    monkeypatch.setattr(
        index,
        "_covered_enough",
        lambda *args: candidate_counts.append(len(args[0])) or covered_enough(*args),
    )
    results = index.match_texts(
        pa.array([" ".join(phrase), " ".join([*phrase, generate_text(7, 8)])])
    ).to_pylist()
    assert [[match["item_id"] for match in matches] for matches in results] == [
        [600],
        [7, 600],
    ]
    assert candidate_counts[0] == 1 and candidate_counts[1] < 12


def test_full_text_is_not_rescanned_for_each_matching_item(monkeypatch):
    items = [generate_text(seed, 30).split() for seed in range(300)]
    scanned_lengths = []
    monkeypatch.setattr(
        decontamination,
        "greedy_tiles",
        lambda text, *args: scanned_lengths.append(len(text))
        or greedy_tiles(text, *args),
    )
    (matches,) = (
        build_seed_index(items, TilingConfig())
        .match_texts(pa.array([" ".join(map(" ".join, items))]))
        .to_pylist()
    )
    expected = [
        [{"start": 30 * item_id, "item_start": 0, "words": 30}]
        for item_id in range(300)
    ]
    assert [match["tiles"] for match in matches] == expected
    assert sum(scanned_lengths) == 300 * 30


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row["text"]) for row in read_sample_table(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_table(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(texts.items())
    ]
    assert [
        row[:2]
        for row in collect_sorted_rows(
            queries.benchmark_contamination(spark, sample_dir)
        )
    ] == expected
    assert any(is_contaminated for _, is_contaminated in expected)


@pytest.mark.parametrize("part_bytes", [2**24, 150])
def test_reordered_edited_and_partial_passages(spark, part_bytes):
    passages = [
        [
            *BENCHMARK_ITEM[14:],
            "and",
            *BENCHMARK_ITEM[7:14],
            "and",
            *BENCHMARK_ITEM[:7],
        ],
        [
            f"«{word.upper()}»,"
            for word in BENCHMARK_ITEM[:9] + ["other"] + BENCHMARK_ITEM[10:]
        ],
        BENCHMARK_ITEM[:10],
        BENCHMARK_ITEM[:9] * 3,
        BENCHMARK_ITEM[::-1],
    ]
    docs_df = documents(
        spark,
        [
            (id_, " ".join([generate_text(id_, 50), *words]))
            for id_, words in enumerate(passages)
        ],
    )
    benchmark_df = benchmark(
        spark,
        None,
        "",
        "w1 w2 w3",
        generate_text(99, 20),
        " ".join(BENCHMARK_ITEM),
        " ".join(BENCHMARK_ITEM),
    )
    expected = [
        (0, True, 4, 1.0),
        (1, True, 4, 0.95),
        (2, True, 4, 0.5),
        (3, False, None, 0.0),
        (4, False, None, 0.0),
    ]
    assert (
        collect_sorted_rows(
            flag_contaminated(
                docs_df, benchmark_df, TilingConfig(part_bytes=part_bytes)
            )
        )
        == expected
    )


def test_long_verbatim_match_is_flagged_regardless_of_coverage(spark):
    item = [f"w{i}" for i in range(300)]
    passages = [
        item[100:249],
        item[:13],
        item[-13:],
        item[:12],
        [*item[:12], "and", *item[9:21]],
    ]
    docs_df = documents(
        spark,
        [
            (id_, " ".join([generate_text(id_, 50), *words]))
            for id_, words in enumerate(passages)
        ],
    )
    benchmark_df = benchmark(spark, " ".join(item))
    contaminated = [
        (0, True, 0, 149 / 300),
        (1, True, 0, 13 / 300),
        (2, True, 0, 13 / 300),
    ]
    assert collect_sorted_rows(flag_contaminated(docs_df, benchmark_df)) == [
        *contaminated,
        (3, False, None, 0.0),
        (4, False, None, 0.0),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id")
    ) == [(3,), (4,)]


def test_detects_long_verbatim_match_of_only_common_phrases():
    index = build_seed_index(
        [[*BENCHMARK_ITEM[:13], generate_text(seed, 60)] for seed in range(20)],
        TilingConfig(),
    )
    results = index.match_texts(
        pa.array([" ".join(BENCHMARK_ITEM[:13]), " ".join(BENCHMARK_ITEM[:12])])
    ).to_pylist()
    assert [[match["item_id"] for match in matches] for matches in results] == [
        list(range(20)),
        [],
    ]


def test_match_reports_tiles_and_does_not_span_documents(spark):
    texts = [
        ["so", *BENCHMARK_ITEM[12:], *BENCHMARK_ITEM[:12]],
        BENCHMARK_ITEM[:9],
        BENCHMARK_ITEM[9:18],
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts))).coalesce(1)
    (match,) = find_benchmark_matches(
        docs_df, benchmark(spark, " ".join(BENCHMARK_ITEM))
    ).collect()
    assert (match.doc_id, match.tiles) == (0, [(9, 0, 12), (1, 12, 8)])


def test_edge_case_rows_are_evaluated_independently(spark, odd_docs):
    long_doc_suffix = dict(EDGE_CASE_ROWS)[LONG_DOC_ID][-20:]
    benchmark_df = benchmark(
        spark,
        generate_text(8, 30),
        generate_text(9, 30),
        " ".join(dict(EDGE_CASE_ROWS)[LONG_DOC_ID].split()[-5:]),
    )
    is_contaminated = odd_docs["text"].isin(
        generate_text(8, 30), generate_text(9, 30)
    ) | odd_docs["text"].endswith(long_doc_suffix)
    assert_same_rows(
        drop_contaminated(odd_docs, benchmark_df),
        odd_docs.where(~is_contaminated.eqNullSafe(True)),
    )
    flagged = collect_sorted_rows(flag_contaminated(odd_docs, benchmark_df))
    assert len(flagged) == len(EDGE_CASE_ROWS) and [
        row[0] for row in flagged if row[1]
    ] == [None, LONG_DOC_ID, 7]


def test_empty_tables_have_no_matches(spark, odd_docs, no_docs):
    assert find_benchmark_matches(odd_docs, benchmark(spark)).isEmpty()
    assert flag_contaminated(
        no_docs, benchmark(spark, " ".join(BENCHMARK_ITEM))
    ).isEmpty()
