"""Tests for PII pattern matching, tagging and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from centavo.llm import personal_data, queries
from centavo.llm.personal_data import (
    find_personal_data,
    label_by_patterns,
    redact_personal_data,
    train_tagger,
)
from centavo.llm.personal_patterns import (
    KINDS,
    find_pattern_spans,
    inject_synthetic_values,
)
from centavo.llm.tagger import (
    CORE,
    viterbi_decode,
    fit_tagger,
    log_likelihood,
    encode_symbols,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows, collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return train_tagger(
        label_by_patterns(
            spark.read.parquet(f"{sample_dir}/documents.parquet").where("doc_id < 700")
        )
    )


def test_pattern_spans_match_reference():
    rng, kind_counts = random.Random(0), Counter()
    parts = [
        "4111",
        "1111",
        "1",
        "0",
        "255",
        "256",
        ".",
        ".",
        ".1",
        " ",
        "-",
        "+1",
        "(",
        "@",
        "@b.c",
        *"aé😀٣",
    ]
    for _ in range(50_000):
        text = "".join(
            rng.choices(parts[: rng.choice([4, 11, 19])], k=rng.randrange(14))
        )
        assert list(find_pattern_spans(text)) == (
            expected := list(reference_spans(text))
        )
        kind_counts.update(kind for kind, _, _ in expected)
    assert min(kind_counts[kind] for kind in KINDS) >= 20


def test_long_character_runs_are_scanned_in_linear_time():
    text = "a" * 10**6 + " @ " + "9" * 10**5 + " " + "0" * 10**4 + "1.2.3.4"
    assert list(find_pattern_spans(text)) == [("ip", len(text) - 10_007, len(text))]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(45, 60, (3, 9))
    tags = rng.integers(0, 5, (3, 9))
    network = fit_tagger(windows, tags, kinds=2, updates=2)
    for name, gradient in log_likelihood(network, windows.T, tags.T)[1].items():
        weights = getattr(network, name)
        step = (0.003 * rng.standard_normal(gradient.shape)).astype(np.float32)
        log_probs = []
        for delta in (step, -2 * step, step):
            weights += delta
            log_probs.append(log_likelihood(network, windows.T, tags.T)[0])
        assert (log_probs[0] - log_probs[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02, abs=1e-4
        )


def test_viterbi_decode_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(30):
        transitions, scores = rng.uniform(-1, 1, (3, 3)), rng.normal(
            rng.uniform(-5, 1), 1, (10, 3)
        ) * [0, 1, 1]

        def score_path(path, emissions):
            return emissions[range(len(path)), path].sum() + sum(
                transitions[tag_pair] for tag_pair in pairwise([0, *path, 0])
            )

        segments = np.split(scores, [1, 5])
        best_paths = [
            max(
                product(range(3), repeat=len(segment)),
                key=lambda path: score_path(path, segment),
            )
            for segment in segments
        ]
        assert tuple(viterbi_decode(scores, np.array([0, 1, 5]), transitions)) == sum(
            best_paths, ()
        )


def test_tagger_detects_held_out_pii_and_ignores_plain_text(tagger, sample_dir):
    held_out = [
        row["text"]
        for row in read_sample_table(sample_dir, "documents")
        if row["doc_id"] >= 700
    ]
    texts, spans = zip(
        *(
            inject_synthetic_values(text, random.Random(seed), 500)
            for seed, text in enumerate(held_out)
        )
    )
    injected = {
        (row, KINDS.index(kind), start, end)
        for row, row_spans in enumerate(spans)
        for kind, start, end in row_spans
    }
    detected = {
        tuple(span)
        for span in tagger.spans(encode_symbols(list(texts))).tolist()
        if span[3] - span[2] >= 6
    }
    assert len(detected & injected) >= 0.9 * max(len(injected), len(detected))
    assert not len(
        tagger.spans(
            encode_symbols([text for text in held_out if not re.search("[0-9@]", text)])
        )
    )


def test_value_crossing_window_boundary_yields_single_span(tagger):
    starts = range(CORE - 16, CORE + 2)
    texts = [
        f"{generate_text(0, 99)[: start - 1]} (614) 555-0142 {generate_text(1, 9)}"
        for start in starts
    ]
    assert tagger.spans(encode_symbols(texts)).tolist() == [
        [row, 3, start, start + 14] for row, start in enumerate(starts)
    ]


def test_redacts_adjacent_values_missed_by_patterns(spark, tagger):
    text = f"{generate_text(0, 9)} +1 (614) 555-0142 4000123456789011 {generate_text(1, 9)}"
    ((redacted,),) = collect_sorted_rows(
        redact_personal_data(documents(spark, [(1, text)]), tagger).select("text")
    )
    assert not list(find_pattern_spans(text)) and not re.search("[0-9]", redacted)


def test_sample_output_includes_all_pattern_spans(
    spark, sample_dir, tagger, monkeypatch
):
    monkeypatch.setattr(queries, "train_tagger", lambda labelled_df: tagger)
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample_dir, "documents")
    }
    n_extra_spans = 0
    for doc_id, *counts, digest, spans in collect_sorted_rows(
        queries.personal_data(spark, sample_dir)
    ):
        pattern_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts.pop(doc_id))
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in pattern_spans
        ] == pattern_spans
        n_extra_spans += spans.count(":") // 2 - len(pattern_spans)
    assert n_extra_spans and not texts


def test_redacts_end_of_long_text_and_merges_overlapping_spans(spark, tagger):
    prefix = "😀 " + generate_text(0, 50_000)
    docs_df = documents(
        spark,
        [
            (1, f"{prefix} to 1.2.3.4@example.test or (614) 555-0142"),
            (2, "in 2024, 3 of 12.5"),
        ],
    )
    expected = f"{prefix} to [EMAIL] or [PHONE]"
    redacted_df = redact_personal_data(docs_df, tagger, "n_chars").select(
        "text", "n_chars"
    )
    assert collect_sorted_rows(redacted_df) == [
        ("in 2024, 3 of 12.5", None),
        (expected, len(expected)),
    ]


def test_edge_case_rows_have_no_spans_and_are_unchanged(odd_docs, tagger):
    tagged_df = find_personal_data(odd_docs, tagger)
    assert [row.spans for row in tagged_df.collect()] == [[]] * len(
        EDGE_CASE_ROWS
    ) and set(CONFLICTING_COLUMNS) <= set(tagged_df.columns)
    assert_same_rows(redact_personal_data(odd_docs, tagger, "n_chars"), odd_docs)


def create_labelled_df(spark, rows):
    return spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start long, end long>>"
    )


def test_learns_custom_pii_kind_from_labelled_spans(spark):
    rng, rows = random.Random(0), []
    for seed in range(400):
        prefix, tax_id = f"{generate_text(seed, 8)} ", re.sub(
            "#", lambda _: str(rng.randrange(10)), "###.###.###-##"
        )
        span = ("tax", len(prefix), len(prefix + tax_id))
        rows.append(
            (
                f"{prefix}{tax_id} in {1900 + seed} {generate_text(seed, 6, 'bb')}",
                [span],
            )
        )
    custom_tagger = train_tagger(
        create_labelled_df(spark, rows[50:]), updates=200, other_kinds=["tax"]
    )
    held_out = [text for text, _ in rows[:50]]
    redacted_df = redact_personal_data(
        documents(spark, enumerate(held_out)), custom_tagger
    )
    assert [row[1] for row in collect_sorted_rows(redacted_df)] == [
        re.sub("[0-9.-]{14}", "[TAX]", text) for text in held_out
    ]


def test_training_ignores_invalid_labels(spark):
    text = "write to a@b.test today"
    valid_span = ("email", 9, 17)
    invalid_spans = [None, (None, 0, 5), ("name", 0, 5)]
    invalid_spans += [
        ("ip", *bounds) for bounds in ((None, 5), (0, None), (3, 3), (-2, 4), (20, 900))
    ]
    clean_tagger, noisy_tagger = (
        train_tagger(create_labelled_df(spark, rows), updates=3)
        for rows in (
            [(text, [valid_span]), ("hello", [])],
            [
                (text, [valid_span, *invalid_spans]),
                ("hello", None),
                (None, invalid_spans),
            ],
        )
    )
    assert np.array_equal(clean_tagger.output, noisy_tagger.output)


def test_falls_back_to_patterns_without_training_data(spark, no_docs):
    assert train_tagger(label_by_patterns(no_docs)) is None
    assert collect_sorted_rows(
        redact_personal_data(documents(spark, [(1, "a@b.test")]), None).select("text")
    ) == [("[EMAIL]",)]


def test_single_word_is_accepted_as_name_but_not_email():
    tagged_spans = [("email", 0, 8), ("name", 9, 17), ("phone", 18, 26)]
    reconciled_spans = personal_data._reconcile_spans(
        "KALOMINU Pateloka 555-0100", tagged_spans, ("email", "phone", "name")
    )
    assert reconciled_spans == [("phone", 18, 26, False), ("name", 9, 17, False)]
