"""Read and write token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A folder holds one ``*.sequences.arrows`` file per range of document ids. Its batches have the fixed-size-list
columns ``input_ids`` and ``attention_mask``. Documents are concatenated, and only a file's last sequence is padded,
with the mask set to false for the padding. A ``*.documents.arrows`` sidecar file lists the documents and their
lengths. The ``manifest`` Parquet table is written last and lists the committed files, excluding any left by failed
task attempts.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centavo.llm.arrays import Ragged
from centavo.llm.texts import cache_per_worker, text_chunks
from centavo.llm.tokens import Encoder, Vocabulary, as_binary
from centavo.session import shuffle_partitions
from centavo.sources.folders import Folder

SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = "part int, name string, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, sequence_length: int = 2048
) -> None:
    """Tokenize ``text`` and write the token ids, in ascending ``doc_id`` order, to a new folder on shared storage.

    A null or empty text is written as just the end token, and a long text spans as many sequences as needed.
    Duplicate rows are all written. Ties on ``doc_id`` are broken by a hash of the text, and null ids sort last.
    Other columns are ignored. Empty input produces an empty manifest and no token files.

    Texts are shuffled once and token ids are never shuffled: each task encodes its partition and streams it to its
    own file.
    """
    base_uri = Folder(docs.sparkSession, folder).absolute().path
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(vocabulary))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = text_chunks(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}"
        counts = _write_file_pair(
            f"{base_uri}/{name}",
            chain([first_chunk], chunks),
            get_encoder(),
            sequence_length,
        )
        yield pa.RecordBatch.from_pylist(
            [{"part": np.int32(partition_id), "name": name, **counts}]
        )

    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash"]
    (
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("text").cast("string"),
            F.xxhash64("text").alias("text_hash"),
        )
        .repartitionByRange(*sort_keys, F.spark_partition_id())
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{base_uri}/manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file pair, with ``start`` set to the total token count of all preceding files."""
    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    base_uri = Folder(spark, folder).absolute().path

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file_pair(f"{base_uri}/{entry['name']}", entry["start"])

    manifest = read_manifest(spark, base_uri).repartition(
        shuffle_partitions(spark), "part"
    )
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class SequenceFile:
    """Random-access reader for the sequences in one file: ``ids, mask = SequenceFile(uri)[index]``.

    Files on a mounted disk are memory-mapped. Opening one reads only the batch headers, and the returned arrays are
    zero-copy views. Files in an object store are read into memory instead.
    """

    def __init__(self, uri: str):
        with _open_input_stream(uri) as reader:
            self.sequence_length = reader.schema.field("input_ids").type.list_size
            self._batches = list(reader)

    def __len__(self) -> int:
        return sum(map(len, self._batches))

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        batch_index, row_index = divmod(
            index if index >= 0 else range(len(self))[index], SEQUENCES_PER_BATCH
        )
        return tuple(
            column[row_index].values for column in self._batches[batch_index].columns
        )

    def all_ids(self) -> pa.ChunkedArray:
        """Return the concatenated token ids of all sequences, including the trailing padding."""
        return pa.chunked_array([batch["input_ids"].values for batch in self._batches])


def _write_file_pair(
    stem: str, chunks: Iterable[pa.RecordBatch], encoder: Encoder, seq_len: int
) -> dict[str, int]:
    buffer = np.empty(0, encoder.id_type)
    tokens_per_batch = SEQUENCES_PER_BATCH * seq_len
    n_documents = n_tokens = 0
    with (
        _open_output_stream(f"{stem}.sequences.arrows") as sequence_file,
        _open_output_stream(f"{stem}.documents.arrows") as document_file,
        pa.ipc.new_stream(
            sequence_file, _build_sequence_batch(buffer, seq_len).schema
        ) as sequence_writer,
        pa.ipc.new_stream(document_file, _DOCUMENTS_SCHEMA) as document_writer,
    ):
        for chunk in chunks:
            ids = encoder.encode(chunk["text"])
            document_writer.write_batch(
                pa.record_batch([chunk["doc_id"], ids.sizes], schema=_DOCUMENTS_SCHEMA)
            )
            n_documents, n_tokens = n_documents + len(ids), n_tokens + len(ids.values)
            buffer = np.concatenate([buffer, ids.values])
            while len(buffer) >= tokens_per_batch:
                sequence_writer.write_batch(
                    _build_sequence_batch(buffer[:tokens_per_batch], seq_len)
                )
                buffer = buffer[tokens_per_batch:]
        if len(buffer):
            sequence_writer.write_batch(_build_sequence_batch(buffer, seq_len))
    return {"n_documents": n_documents, "n_tokens": n_tokens}


def _build_sequence_batch(ids: np.ndarray, seq_len: int) -> pa.RecordBatch:
    padding = (0, -len(ids) % seq_len)
    columns = {
        "input_ids": np.pad(ids, padding),
        "attention_mask": np.pad(np.ones(len(ids), bool), padding),
    }
    return pa.record_batch(
        {
            name: pa.FixedSizeListArray.from_arrays(flat, seq_len)
            for name, flat in columns.items()
        }
    )


def _read_file_pair(stem: str, file_start: int) -> Iterator[pa.RecordBatch]:
    all_ids = SequenceFile(f"{stem}.sequences.arrows").all_ids()
    offset = 0
    with _open_input_stream(f"{stem}.documents.arrows") as document_reader:
        for batch in document_reader:
            sizes = batch["n_tokens"].to_numpy()
            ids = Ragged.of_sizes(all_ids.slice(offset, sizes.sum()).to_numpy(), sizes)
            start = file_start + offset + ids.offsets[:-1]
            yield pa.record_batch(
                dict(
                    doc_id=batch["doc_id"],
                    start=start,
                    n_tokens=sizes,
                    ids=as_binary(ids),
                )
            )
            offset += len(ids.values)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix(
            "file://"
        ).removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_output_stream(uri: str) -> pa.NativeFile:
    file_system, path = _locate(uri)
    return file_system.open_output_stream(path)


def _open_input_stream(uri: str) -> pa.RecordBatchStreamReader:
    file_system, path = _locate(uri)
    return pa.ipc.open_stream(file_system.open_input_file(path))
