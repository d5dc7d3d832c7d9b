"""Store a tokenized corpus as Arrow stream files, with zero-copy random access to fixed-length sequences.

Token ids are ordered by ascending ``doc_id`` and partitioned into shards, and each shard is split into
sequences. A shard is one stream file whose batches have one row per sequence:

- ``input_ids``: a fixed-size list of uint16 token ids, or uint32 if the vocabulary requires it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a shard;
- ``document_ends``: a fixed-size list of booleans, true for the last token of each document;
- ``doc_ids``: the ids of the documents that end in this sequence.

A Parquet ``manifest`` lists the shards. It is written last, so a directory without one is incomplete.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tickerloom.llm.ragged import Ragged
from tickerloom.llm.rows import document_id
from tickerloom.llm.tasks import (
    SLICE_BYTES,
    WorkerBroadcast,
    split_batches,
    estimated_row_bytes,
    normalized_text,
)
from tickerloom.llm.tokenizer import Encoder
from tickerloom.sources import files
from tickerloom.sources.formats import PARQUET
from tickerloom.sources.tables import create_local_dataframe

SHARD_BYTES = 64 << 20

_SHARD_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, first_token bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


@dataclass(frozen=True)
class TokenLayout:
    """Special token ids, sequence length and batch size of the token files."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 512


class TokenFile:
    """Random-access shard reader for training loops. Local files are memory-mapped and never copied."""

    def __init__(self, uri: str):
        with pa.ipc.open_stream(_open(uri)) as stream:
            self.batches = list(stream)

    def __len__(self) -> int:
        return (len(self.batches) - 1) * len(self.batches[0]) + len(self.batches[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the ids and masks of one sequence in constant time. ``to_numpy()`` on the ids is also zero-copy."""
        batch_idx, row_idx = divmod(range(len(self))[index], len(self.batches[0]))
        return {
            name: self.batches[batch_idx][name][row_idx].values
            for name in self.batches[batch_idx].schema.names
        }


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    layout: TokenLayout,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each full text, write the shards to a new or empty directory, and return the manifest.

    ``folder`` may be on any file system accessible to both Spark and Arrow. ``layout.end_id`` is appended to each
    document and is the only token of a null or empty text. All rows are written, including duplicates. Null
    document ids sort last, and ties are broken by text hash. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.list_child_names(spark, folder):
        raise FileExistsError(
            f"Token files need a new or empty folder, and {folder} is not"
        )
    uri = files.get_qualified_uri(spark, folder)
    broadcast = WorkerBroadcast(encoder)
    id_type = (
        np.uint16
        if max(encoder.vocabulary_size - 1, layout.end_id, layout.pad_id) < 1 << 16
        else np.uint32
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (b["doc_id"], broadcast.get().encode(b["text"], layout.end_id))
            for b in split_batches(batches)
        )
        return _write_shard(uri, _to_sequence_batches(encoded, layout, id_type))

    shards = sorted(
        _partition_into_shards(docs, shard_bytes)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
        .collect()
    )
    token_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_rows = [
        (*shard, offset) for shard, offset in zip(shards, token_offsets, strict=False)
    ]
    PARQUET.write(
        create_local_dataframe(spark, manifest_rows, MANIFEST_SCHEMA),
        f"{folder}/manifest",
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per shard. ``first_token`` is the shard's global token offset, excluding padding."""
    return PARQUET.read(spark, f"{folder}/manifest", MANIFEST_SCHEMA)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct one row per document from the token files, with its global token offset and ``token_ids``.

    ``token_ids`` holds little-endian uint32 values and includes the end token. Each task streams its own shards.
    """
    uri = files.get_qualified_uri(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(f"{uri}/{shard['file']}") as source:
                yield from _to_document_batches(
                    pa.ipc.open_stream(source), shard["first_token"]
                )

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def _partition_into_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition and sort the texts. The last sort key, the source partition, lets duplicate rows span shards."""
    total_bytes = (
        docs.agg(F.sum(estimated_row_bytes(normalized_text()))).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        1,
        math.ceil(total_bytes / shard_bytes),
        min(parallelism, total_bytes // SLICE_BYTES),
    )
    texts = docs.select(
        document_id(),
        normalized_text().alias("text"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text"), "origin"]
    return (
        texts.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )


def _open(uri: str) -> pa.NativeFile:
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, pyarrow.fs.LocalFileSystem)
        else fs.open_input_stream(path)
    )


def _write_shard(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its metadata.

    Each task attempt writes its own hidden temporary file and then renames it, so failures leave no partial shard.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    task = TaskContext.get()
    fs, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    shard = {
        "file": f"shard-{task.partitionId():08d}.arrows",
        "n_documents": 0,
        "n_tokens": 0,
        "n_sequences": 0,
    }
    temp_path = f"{folder}/.{shard['file']}.{task.taskAttemptId()}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as stream:
        for batch in chain([first_batch], batches):
            stream.write_batch(batch)
            shard["n_documents"] += len(batch["doc_ids"].values)
            shard["n_tokens"] += batch["attention_mask"].values.true_count
            shard["n_sequences"] += len(batch)
    fs.move(temp_path, f"{folder}/{shard['file']}")
    yield pa.RecordBatch.from_pylist([shard])


def _to_sequence_batches(
    documents: Iterable[tuple[pa.Array, Ragged]], layout: TokenLayout, id_type: type
) -> Iterator[pa.RecordBatch]:
    """Pack tokenized documents into batches of fixed-length sequences. Only the last batch may be partial."""
    batch_tokens = layout.sequence_length * layout.sequences_per_batch
    tokens = np.empty(0, id_type)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for new_doc_ids, token_ids in documents:
        ends = np.concatenate([ends, len(tokens) + token_ids.offsets[1:] - 1])
        tokens = np.concatenate([tokens, token_ids.values.astype(id_type)])
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(tokens) >= batch_tokens:
            n_complete = np.searchsorted(ends, batch_tokens)
            yield _build_sequence_batch(
                tokens[:batch_tokens], ends[:n_complete], doc_ids[:n_complete], layout
            )
            tokens = tokens[batch_tokens:]
            ends = ends[n_complete:] - batch_tokens
            doc_ids = doc_ids[n_complete:]
    if len(tokens):
        yield _build_sequence_batch(tokens, ends, doc_ids, layout)


def _build_sequence_batch(
    tokens: np.ndarray, ends: np.ndarray, doc_ids: pa.Array, layout: TokenLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(tokens, (0, -len(tokens) % length), constant_values=layout.pad_id)
    is_token, is_end = np.zeros((2, len(padded)), bool)
    is_token[: len(tokens)] = is_end[ends] = True
    doc_id_offsets = np.searchsorted(ends, np.arange(0, len(padded) + 1, length))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(is_token), length
            ),
            "document_ends": pa.FixedSizeListArray.from_arrays(
                pa.array(is_end), length
            ),
            "doc_ids": pa.ListArray.from_arrays(doc_id_offsets, doc_ids),
        }
    )


def _to_document_batches(
    batches: Iterable[pa.RecordBatch], token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from a shard's sequence batches. A document may span any number of batches."""
    remainder = np.empty(0, "<u4")
    for batch in batches:
        input_ids, is_token, is_end = (
            batch[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("input_ids", "attention_mask", "document_ends")
        )
        doc_offsets = np.concatenate(
            [[0], len(remainder) + np.flatnonzero(is_end[is_token]) + 1]
        )
        tokens = np.concatenate([remainder, input_ids[is_token]], dtype="<u4")
        documents = Ragged(tokens[: doc_offsets[-1]], np.diff(doc_offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": token_offset + doc_offsets[:-1],
                "n_tokens": documents.sizes,
                "token_ids": documents.to_binary(),
            }
        )
        remainder = tokens[doc_offsets[-1] :]
        token_offset = token_offset + doc_offsets[-1]
