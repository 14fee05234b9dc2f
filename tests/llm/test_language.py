"""Tests for language identification on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from centavo.llm import queries
from centavo.llm.language import (
    drop_unidentified,
    identify_languages,
    count_ngram_presence,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 40, language), language)
        for seed, language in enumerate(["aa"] * 300 + ["bb"] * 12)
    ]
    rows += [
        (None, "123", "digits"),
        (1, None, "nothing"),
        (2, "unlabelled", None),
        *[rows[0]] * 200,
    ]
    return train_language_model(documents(spark, rows), max_examples=100, landmarks=16)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_table(sample_dir, "documents")
    }
    predictions = collect_sorted_rows(queries.language_id(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (id_, zlib.crc32(b"%d" % id_) % 4 == 2) for id_ in sorted(languages)
    ]
    assert (
        np.mean(
            [
                languages[doc_id] == lang_pred
                for doc_id, held_out, lang_pred, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Banana bread", "bandana"]
    padded = [f" {text.lower()}    " for text in texts]
    ngrams = [
        {
            text[start : start + n]
            for start in range(len(text) - 3)
            for n in (1, 2, 3, 4)
        }
        for text in padded
    ]
    presence = count_ngram_presence(pa.array(texts)).astype(int)
    assert (presence @ presence.T).tolist() == [
        [len(left & right) for right in ngrams] for left in ngrams
    ]


@pytest.mark.parametrize("length", [1023, 1024, 1025, 70_001])
def test_passages_cover_every_text_position(length):
    positions = [0, 511, 512, 513, length // 2, length - 2, length - 1]
    presence = count_ngram_presence(
        pa.array(["a" * pos + "z" + "a" * (length - pos - 1) for pos in positions])
    )
    (z_index,) = np.flatnonzero(
        count_ngram_presence(pa.array(["bzb", "czc"])).all(axis=0)
        & (count_ngram_presence(pa.array([""]))[0] == 0)
    )
    assert presence[:, z_index].all()


@pytest.mark.parametrize("main, quoted", [("aa", "bb"), ("bb", "aa")])
def test_predicts_dominant_language_despite_foreign_quotation(model, main, quoted):
    (prediction,) = model.predict(
        pa.array([f"{generate_text(1, 500, quoted)} {generate_text(2, 20_000, main)}"])
    ).to_pylist()
    assert prediction["language"] == main and prediction["score"] > 0.9


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb")


def test_unknown_scripts_and_texts_without_letters_are_dropped(spark, model):
    texts = [
        generate_text(900, 20),
        "1 " * 50_000 + generate_text(901, 20, "bb"),
        "完全不同的文字",
        "12 + 34",
        "",
        None,
    ]
    docs_df = documents(
        spark, [(doc_id, text, "wrong") for doc_id, text in enumerate(texts)]
    )
    assert [
        row[0] for row in collect_sorted_rows(drop_unidentified(docs_df, model))
    ] == [0, 1]
    predictions = [
        row[1]
        for row in collect_sorted_rows(
            identify_languages(docs_df, model).select("doc_id", "lang_pred")
        )
    ]
    assert predictions[:2] + predictions[3:] == ["aa", "bb", "und", "und", "und"]


def test_preserves_edge_case_rows(odd_docs, model):
    predictions_df = identify_languages(odd_docs, model)
    assert predictions_df.columns == odd_docs.columns
    rows = predictions_df.select("text", "lang_pred", "score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (language == "und") == (score == 0) == (not (text or "").strip())
        for text, language, score in rows
    )


def test_untrained_model_predicts_undetermined_and_drops_no_rows(spark, no_docs):
    untrained_model = train_language_model(no_docs)
    docs_df = documents(spark, [(1, "word")])
    assert collect_sorted_rows(
        identify_languages(docs_df, untrained_model).select("lang_pred", "score")
    ) == [("und", 0)]
    assert drop_unidentified(docs_df, untrained_model).count() == 1
