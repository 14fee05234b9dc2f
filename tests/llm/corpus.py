"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "te"],
    "bb": ["sch", "ung", "zü", "rei", "eck", "wo"],
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "spans",
        "lang_pred",
        "predicted",
        "shard",
        "sequence_id",
        "offset",
        "n_tokens",
        "bits_per_byte",
    ),
    *(
        "key",
        "count",
        "row",
        "size",
        "node",
        "number",
        "draw",
        "component",
        "pivot",
        "row_key",
        "item_id",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


# This document's text exceeds the chunk size.
LONG_DOC_ID = 6
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Ça 😀 <|endoftext|> ΟΔΟΣ é İ\x00"),
    *[(5, generate_text(5, 30))] * 2,
    (LONG_DOC_ID, (generate_text(6, 3000) + "\n") * 105 + "the very end"),
    (7, generate_text(7, 30)),
    (7, generate_text(8, 30)),
    (None, generate_text(9, 30)),
    (None, None),
    (-(2**62), "x" * 5000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    schema = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_sample_table(sample_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(sample_dir, f"{table_name}.parquet")).to_pylist()


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_file: str, eos_id: int
) -> list[list[int]]:
    """Encode each text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]
