"""Round-trip tests for token files against the reference tokenizer."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from centavo.llm import queries, tokens
from centavo.llm.texts import utf8_bytes
from centavo.llm.token_files import (
    SequenceFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from centavo.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    read_sample_table,
)
from tests.support import collect_sorted_rows, session_settings

WORD_BPE = queries.TOKENIZER_FILE


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 10)
    rng = np.random.default_rng(0)
    encoder = Encoder(Vocabulary.load(name, 2))
    parts = [
        *"aBΣİß1'. \t\n\r\x0b\x1c\x85\xa0́​가😀",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    parts += [" word", " Éta", *", . ! ? ; : ×ÿ"]
    for last_text in (None, "a separator \x01 among the words", ""):
        texts = ["".join(rng.choice(parts, rng.integers(25))) for _ in range(3000)] + [
            last_text
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts))
        ] == reference_token_ids(texts, name, 2)


def test_full_cache_retains_recurring_words_and_evicts_others(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 8)
    cache_misses = Counter()

    def encode_words(words):
        cache_misses.update(words.to_pylist())
        return utf8_bytes(words)

    encoder = tokens._CachedWordEncoder(encode_words, np.uint8)
    for i in [*range(50), 0]:
        assert bytes(encoder.encode(pa.array([f"the w{i} end"]))[0]) == b"thew%dend" % i
    assert (cache_misses["the"], cache_misses["end"], cache_misses["w0"]) == (1, 1, 2)


def test_sample_round_trips_in_order_across_multiple_files(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_sample_table(sample_dir, "documents")
        )
    )
    token_ids = reference_token_ids(texts, WORD_BPE, 2)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_rows(queries.token_files(spark, sample_dir))
    assert actual == list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            checksums,
        )
    )


def test_edge_cases_round_trip_and_orphan_files_are_ignored(spark, odd_docs, tmp_path):
    output_dir = tmp_path / "token files"
    write_token_files(odd_docs, str(output_dir), Vocabulary.load(WORD_BPE, 2))
    for path in list(output_dir.glob("*.arrows")):
        path.with_name(f"failed-attempt-{path.name}").write_bytes(path.read_bytes())
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = zip(
        doc_ids,
        (
            np.array(ids, "<u4").tobytes()
            for ids in reference_token_ids(texts, WORD_BPE, 2)
        ),
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(filter(None, doc_ids)),
        None,
        None,
    ]
    assert [row.start for row in stored_rows[1:]] == list(
        accumulate(row.n_tokens for row in stored_rows[:-1])
    )


def test_sequences_have_fixed_length_and_reads_are_zero_copy(spark, tmp_path):
    text = generate_text(0, 3000)
    (expected,) = reference_token_ids([text], WORD_BPE, 2)
    write_token_files(
        documents(spark, [(1, text)]),
        str(tmp_path),
        Vocabulary.load(WORD_BPE, 2),
        sequence_length=16,
    )
    (entry,) = read_manifest(spark, str(tmp_path)).collect()
    allocated_before = pa.total_allocated_bytes()
    file = SequenceFile(f"{tmp_path}/{entry.name}.sequences.arrows")
    (ids, mask), (last_ids, last_mask) = file[300], file[-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        len(file) == -(-len(expected) // 16)
        and len(last_ids) == len(last_mask) == file.sequence_length == 16
    )
    assert ids.to_numpy(zero_copy_only=True).tolist() == expected[4800:4816] and all(
        mask.to_pylist()
    )
    assert last_ids.filter(last_mask).to_pylist() == expected[16 * (len(file) - 1) :]


def test_empty_table_writes_no_token_files(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), Vocabulary.load(WORD_BPE, 2))
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.arrows")
    )
