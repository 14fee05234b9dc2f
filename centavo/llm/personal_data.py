"""Detect and redact personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger scans every text in full and adds what they miss,
such as phone numbers without a country code and mistyped card numbers. Given labelled spans, it can also learn kinds
that have no pattern, such as tax numbers. Detection and redaction require no shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.llm.personal_patterns import (
    KINDS,
    Span,
    find_pattern_spans,
    inject_synthetic_values,
)
from centavo.llm.selection import deterministic_uniform
from centavo.llm.tagger import Tagger, fit_tagger, encode_symbols
from centavo.llm.texts import map_texts, text_chunks

TRAINING_WINDOW = 80
# Each kind has two tags, and a tag must fit in a signed byte.
MAX_KINDS = 63

# Addresses and numbers have at least six characters (e.g. a@b.co), no surrounding whitespace and no line breaks.
_CANDIDATE_VALUE_PATTERN = re.compile(r"\S.{4,}\S")
_OTHER_VALUE_PATTERN = re.compile(r"\S(.*\S)?")
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_EXAMPLE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN)})
_DETECTED_SPANS = pa.list_(pa.struct([*_SPAN, ("by_pattern", pa.bool_())]))


@dataclass(frozen=True)
class NamedTagger(Tagger):
    """A tagger with the names of the PII kinds it detects. Pattern-based kinds are listed first."""

    kinds: tuple[str, ...]


def label_by_patterns(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate training examples from an unlabelled corpus, as ``text`` and ``spans`` of (kind, start, end).

    Samples at most ``max_documents`` distinct texts by hash, labels their pattern matches and injects synthetic
    values.
    """

    def build_examples(texts: pa.Array) -> pa.Array:
        examples = [
            inject_synthetic_values(text, Random(text)) for text in texts.to_pylist()
        ]
        return pa.array(examples, _EXAMPLE)

    sample_key = deterministic_uniform("text")
    fraction = max_documents / max(docs.count(), 1)
    sampled = (
        docs.select(F.col("text").cast("string"))
        .where(sample_key < fraction)
        .distinct()
        .orderBy(sample_key)
        .limit(max_documents)
    )
    example = map_texts(build_examples, F.col("text"), _EXAMPLE)
    return sampled.select(example.alias("example")).select("example.*")


def train_tagger(
    labelled: DataFrame,
    max_windows: int = 20_000,
    updates: int = 400,
    other_kinds: Sequence[str] = (),
) -> NamedTagger | None:
    """Train a tagger on at most ``max_windows`` windows of ``text`` and ``spans``. Return None if there is no text.

    The tagger learns the pattern-based kinds plus ``other_kinds``. Spans are ignored if they are of any other kind,
    are null, have a null field, or are empty or out of bounds. When spans overlap, the later one takes precedence.
    """
    kinds = tuple(dict.fromkeys([*KINDS, *other_kinds]))
    if len(kinds) > MAX_KINDS:
        raise ValueError(f"A tagger learns at most {MAX_KINDS} kinds")

    def split_into_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            windows = [
                window
                for row in chunk.to_pylist()
                for window in _training_windows(**row, kinds=kinds)
            ]
            yield pa.record_batch({"window": pa.array(windows, pa.binary())})

    windows = (
        labelled.select("text", "spans")
        .where(F.col("text") != "")
        .mapInArrow(split_into_windows, "window binary")
    )
    sampled = (
        windows.orderBy(deterministic_uniform("window"))
        .limit(max_windows)
        .toArrow()["window"]
        .to_pylist()
    )
    if not sampled:
        return None
    symbols, tags = (
        np.frombuffer(b"".join(sampled), np.uint8)
        .reshape(-1, 2, TRAINING_WINDOW)
        .swapaxes(0, 1)
    )
    return NamedTagger(
        **vars(fit_tagger(symbols, tags, len(kinds), updates)), kinds=kinds
    )


def find_personal_data(docs: DataFrame, tagger: NamedTagger | None) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end, by_pattern) for all PII in ``text``, sorted by kind and start.

    Offsets are in code points, and the end is exclusive. All pattern matches are kept, even when different kinds
    overlap, and the tagger only adds spans outside them. Null and empty texts have no spans. All rows, including
    duplicates, and all other columns are preserved. An existing ``spans`` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts.to_pylist(), tagger), _DETECTED_SPANS)

    return docs.withColumn(
        "spans", map_texts(detect_batch, F.col("text"), _DETECTED_SPANS)
    )


def redact_personal_data(
    docs: DataFrame, tagger: NamedTagger | None, length_column: str | None = None
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Rows without PII, including those with null text, are
    unchanged. In redacted rows, ``length_column`` is set to the new character count. All rows and all other columns
    are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        redacted_texts = [
            _redact_spans(text, spans) if spans else None
            for text, spans in zip(raw_texts, _detect_spans(raw_texts, tagger))
        ]
        return pa.array(redacted_texts, pa.string())

    redacted = map_texts(redact_batch, F.col("text"), "string")
    length_update = (
        {length_column: F.coalesce(F.length(redacted), length_column)}
        if length_column in docs.columns
        else {}
    )
    return docs.withColumns({"text": F.coalesce(redacted, "text"), **length_update})


def _training_windows(
    text: str, spans: list[dict | None] | None, kinds: Sequence[str]
) -> Iterator[bytes]:
    """Yield the symbols and tags of fixed-size windows covering the text, padding the first and last windows."""
    left_pad = Random(text).randrange(TRAINING_WINDOW)
    symbols = encode_symbols(
        ["\n" * left_pad + text + "\n" * (TRAINING_WINDOW - 1)]
    ).values
    tags = np.zeros_like(symbols)
    for span in filter(None, spans or ()):
        kind = span["kind"]
        start = span["start"]
        end = span["end"]
        if kind in kinds and None not in (start, end) and 0 <= start < end <= len(text):
            begin_tag = 2 * kinds.index(kind) + 1
            tags[left_pad + start : left_pad + end] = begin_tag + 1
            tags[left_pad + start] = begin_tag
    for start in range(0, left_pad + len(text), TRAINING_WINDOW):
        yield symbols[start : start + TRAINING_WINDOW].tobytes() + tags[
            start : start + TRAINING_WINDOW
        ].tobytes()


def _detect_spans(
    texts: list[str], tagger: NamedTagger | None
) -> list[list[tuple[str, int, int, bool]]]:
    kinds = tagger.kinds if tagger else KINDS
    tagger_spans: list[list[Span]] = [[] for _ in texts]
    for row_index, kind_index, start, end in (
        tagger.spans(encode_symbols(texts)).tolist() if tagger else ()
    ):
        tagger_spans[row_index].append((kinds[kind_index], start, end))
    return [
        _reconcile_spans(text, spans, kinds) for text, spans in zip(texts, tagger_spans)
    ]


def _reconcile_spans(
    text: str, tagger_spans: list[Span], kinds: Sequence[str]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    if tagger_spans:
        characters = list(text)
        for _, start, end, _ in spans:
            characters[start:end] = "\n" * (end - start)
        masked_text = "".join(characters)
        for kind, start, end in tagger_spans:
            spans += [
                (kind, *match.span(), False)
                for match in _find_candidate_values(masked_text, kind, start, end)
            ]
    return sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))


def _find_candidate_values(
    text: str, kind: str, start: int, end: int
) -> Iterator[re.Match]:
    """Find plausible values of ``kind`` in a tagged span. A single word can be a name, but not an address or number."""
    if kind not in KINDS:
        return _OTHER_VALUE_PATTERN.finditer(text, start, end)
    return (
        match
        for match in _CANDIDATE_VALUE_PATTERN.finditer(text, start, end)
        if not match[0].isalpha()
    )


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
