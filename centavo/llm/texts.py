"""Handing whole texts to array code in chunks of bounded size, and splitting them into words there."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from centavo.llm.arrays import (
    Ragged,
    index_ranges,
    mix64,
    sliding_uint_view,
    sizes_to_offsets,
)

CHUNK_BYTES = 2**21
# What a row counts for beside its text, which bounds the number of empty or tiny texts in a chunk.
_ROW_BYTES = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kept = TypeVar("Kept")


def use_small_batches(spark: SparkSession) -> None:
    """Have Spark hand Python a few chunks of text at a time, unless the session has chosen a size itself.

    A batch is held several times over outside the heap, so this lowers the memory that an executor needs.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, 7 * CHUNK_BYTES // 2)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows with at most ``max_bytes`` of text. A longer text is not cut, but makes a chunk by itself."""
    ends = sizes_to_offsets(byte_lengths(texts) + _ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in chunks, by the size of their column ``text``."""
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            yield batch[rows]


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str | pa.DataType,
) -> Column:
    """The column that ``function`` computes from chunks of texts, in which null has become the empty text."""

    def by_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts[rows]) for rows in chunk_slices(texts)])

    by_chunks.__name__ = function.__name__
    spark_type = (
        return_type if isinstance(return_type, str) else from_arrow_type(return_type)
    )
    return F.arrow_udf(by_chunks, spark_type)(F.coalesce(text, F.lit("")))


def cache_per_worker(
    spark: SparkSession, make: Callable[[], Kept]
) -> Callable[[], Kept]:
    """A function that gives all tasks of one Python worker the same object, for caches that can't change a result.

    A worker unpacks a broadcast value only once, so what a task leaves in this empty list is there for the next.
    """
    shelf = spark.sparkContext.broadcast([])

    def kept() -> Kept:
        if not shelf.value:
            shelf.value.append(make())
        return shelf.value[0]

    return kept


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def utf8_bytes(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> Ragged:
    """The bytes of each text between two markers. Null counts as empty."""
    framed = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    sizes = byte_lengths(framed)
    return Ragged.of_sizes(
        np.frombuffer(framed.buffers()[2] or b"", np.uint8, sizes.sum()), sizes
    )


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """The runs between ASCII white space in each text, as positions in the array of distinct ones, and that array."""
    return _dictionary_encode_parts(pc.ascii_split_whitespace(texts.fill_null("")))


def split_lines(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """The lines of each text that aren't empty, in the form that ``split_words`` has."""
    return _dictionary_encode_parts(pc.split_pattern(texts.fill_null(""), "\n"))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, from its length and from every eight of its bytes together with their place."""
    data = utf8_bytes(strings, after=bytes(8))
    counts = data.sizes // 8
    places = index_ranges(np.zeros_like(counts), counts)
    starts = np.repeat(data.offsets[:-1], counts) + 8 * places
    lanes = Ragged.of_sizes(sliding_uint_view(data.values, 8)[starts], counts)
    place_keys = mix64(np.arange(1, counts.max(initial=0) + 1, dtype=np.uint64))
    return mix64(
        lanes.sums(mix64(lanes.values ^ place_keys[places]), np.uint64)
        + data.sizes.astype(np.uint64)
    )


def word_hashes(texts: pa.Array) -> Ragged:
    """A 64-bit hash of each word of each text, with A to Z in lower case."""
    words, distinct = split_words(pc.ascii_lower(texts))
    return Ragged(hash_strings(distinct)[words.values], words.offsets)


def _dictionary_encode_parts(parts: pa.ListArray) -> tuple[Ragged, pa.Array]:
    flat = parts.flatten()
    encoded = flat.dictionary_encode()
    codes = Ragged(encoded.indices.to_numpy(), parts.offsets.to_numpy())
    return codes.where(byte_lengths(flat) > 0), encoded.dictionary
