"""Queries that run each corpus operator on full tables in a data directory and return compact, auditable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.llm.context_mixing import score_texts, train_mixing_model
from centavo.llm.decontamination import flag_contaminated
from centavo.llm.language import identify_languages, train_language_model
from centavo.llm.near_duplicates import find_near_duplicate_groups
from centavo.llm.packing import split_into_pieces, estimate_piece_count, pack_pieces
from centavo.llm.personal_data import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from centavo.llm.personal_patterns import KINDS
from centavo.llm.quality import score_quality, train_quality_model
from centavo.llm.selection import in_fold
from centavo.llm.sharding import assign_shards
from centavo.llm.shingles import SimilarityConfig
from centavo.llm.texts import use_small_batches
from centavo.llm.token_files import read_token_files, write_token_files
from centavo.llm.tokens import Vocabulary
from centavo.llm.vector_search import build_approximation_file, quantize_vectors, top_k
from centavo.llm.word_counts import count_words, score_words
from centavo.operators.ranks import with_rank
from centavo.sources.scratch import materialize, scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% Jaccard similarity of five-word shingles and flag the document kept per group."""
    return find_near_duplicate_groups(
        _table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts and digest, plus all pattern and tagger ``spans``."""
    docs = _table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(docs, train_tagger(label_by_patterns(docs))).select(
        "doc_id",
        *map(count_matches, KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", in_fold(4, 2))
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under context-mixing and word-count models, holding out a fifth."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(5, 1).alias("held_out")
    )
    train_docs = docs.where(~F.col("held_out"))
    word_counts = count_words(train_docs)
    train_tokens = F.lit(word_counts.tokens).cast("long").alias("train_tokens")
    return score_words(
        score_texts(docs, train_mixing_model(train_docs)), word_counts
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by integer inner product for each embedding whose id is divisible by 50."""
    index = build_approximation_file(
        quantize_vectors(_table(spark, data_dir, "embeddings"))
    )
    return top_k(index, index.rows.where(F.col("vec_id") % 50 == 0), k=5)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    folder = scratch_folder(spark).path
    write_token_files(
        _table(spark, data_dir, "documents"),
        folder,
        Vocabulary.load(TOKENIZER_FILE, end_id=2),
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards, clustered by length, line length and non-ASCII byte ratio.

    These features depend only on the text, so duplicate texts share a shard unless that would cause skew.
    """
    text = F.col("text")
    features_df = materialize(
        _table(spark, data_dir, "documents").select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            (F.length(text) + 1).alias("characters"),
            (
                F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
            ).alias("lines"),
        )
    )
    size = F.col("size")
    dimensions = [
        F.log(size),
        F.log(size / F.col("lines")),
        1 - F.col("characters") / size,
    ]
    sharded_df = assign_shards(
        features_df, size, dimensions, F.col("text_crc32"), F.col("doc_id"), shards=8
    )
    return with_rank(
        sharded_df, ["shard"], [F.col("doc_id"), F.col("text_crc32")], "slot"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("slot") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels are ``held_out``."""
    docs = _table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, _table(spark, data_dir, "labels").where(~in_fold(3, 1))
    )
    return score_quality(docs, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing half of a benchmark item in any order or one of its 13-grams, and report the match."""
    return flag_contaminated(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each piece's position and token checksum."""
    docs = _table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, Vocabulary.load(TOKENIZER_FILE, end_id=0))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        estimate_piece_count(docs),
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
