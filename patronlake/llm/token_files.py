"""Read and write a tokenized corpus as flat binary files that can be memory-mapped for training.

A corpus directory contains shards range-partitioned by doc_id and a Parquet `manifest` that lists them.
Each shard has the following layout, with all integers little-endian:

    the concatenated token IDs of all documents, 16 bits each if the vocabulary fits, otherwise 32
    the Elias-Fano encoded document boundaries, from 0 to the token count
    the Elias-Fano encoded doc_ids, relative to the first doc_id
    a footer: the byte lengths of these three sections, the first doc_id, the bytes per token ID, and "PLTOKEF1"

Each task attempt writes a uniquely named file and Spark commits the manifest, so orphaned files from lost
executors are never read. The directory must be on a file system that pyarrow can access from every executor.
"""

import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlake.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    rebatch_by_text_size,
    split_by_weight,
    use_small_batches,
)
from patronlake.llm.elias_fano import EliasFano
from patronlake.llm.selection import id_range_index, compute_id_range_bounds
from patronlake.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from patronlake.operators.frames import create_literal_df
from patronlake.session import get_shuffle_partitions
from patronlake.sources.files import hadoop_path

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, documents long, tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_FOOTER_FORMAT = "<QQQqB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"PLTOKEF1"

_DOCUMENTS_PER_BATCH = 8192
_TOKEN_IDS_PER_BATCH = 1 << 21


class TokenShard:
    """Reader for an open shard. Only the footer and the two Elias-Fano indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token shard.")
        (
            token_bytes,
            boundary_bytes,
            doc_id_bytes,
            self._first_doc_id,
            bytes_per_token,
            _,
        ) = struct.unpack(_FOOTER_FORMAT, footer)
        self._file = file
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, token_bytes)
        )
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._doc_ids.count

    def doc_ids(self, start: int, stop: int) -> np.ndarray:
        """Return the doc_ids of the documents at indices [start, stop)."""
        return (
            self._doc_ids.take(np.arange(start, stop)).view(np.int64)
            + self._first_doc_id
        )

    def boundaries(self, start: int, stop: int) -> np.ndarray:
        """Return the starting token offsets of documents [start, stop), followed by the last one's end offset."""
        return self._boundaries.take(np.arange(start, stop + 1)).view(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs at offsets [start, stop)."""
        bytes_per_token = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at(
                (stop - start) * bytes_per_token, start * bytes_per_token
            ),
            self._id_type,
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token IDs of one document. Raises KeyError if `doc_id` is not in the shard."""
        index = bisect_left(
            range(len(self)), doc_id, key=lambda i: self.doc_ids(i, i + 1)[0]
        )
        if index == len(self) or self.doc_ids(index, index + 1)[0] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.boundaries(index, index + 1))


def write_token_files(
    docs: DataFrame, encoder: DocumentEncoder, folder: str, shards: int | None = None
) -> None:
    """Write the documents in doc_id order to at most `shards` files, by default one per shuffle partition.

    Fails if `folder` already contains a corpus. Null or empty text encodes to just the end token. Rows with
    duplicate doc_ids are all written, ordered by text, and rows with a null doc_id are dropped. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    docs = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    bounds = compute_id_range_bounds(docs, shards or get_shuffle_partitions(spark))
    (
        docs.repartitionById(len(bounds) + 1, id_range_index(bounds))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_write_shard, encoder=encoder, folder=_qualify_uri(spark, folder)),
            _MANIFEST_SCHEMA,
        )
        .write.parquet(f"{folder}/manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: doc_id, corpus-wide `start` offset, `n_tokens` and 32-bit `ids`."""
    # Safe to collect: the manifest has only one row per shard.
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest").collect()
    )
    shards = sorted(manifest, key=lambda shard: shard.first_doc_id)
    start_offsets = accumulate((shard.tokens for shard in shards), initial=0)
    read_tasks = [
        (index, shard.file, start)
        for index, (shard, start) in enumerate(zip(shards, start_offsets))
    ]
    return (
        create_literal_df(spark, read_tasks, "number int, file string, start long")
        .repartitionById(max(len(read_tasks), 1), "number")
        .mapInArrow(
            partial(_read_shards, folder=_qualify_uri(spark, folder)), _DOCUMENTS_SCHEMA
        )
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, folder: str
) -> Iterator[pa.RecordBatch]:
    text_batches = rebatch_by_text_size(batches)
    if (first_batch := next(text_batches, None)) is None:
        return
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    filename = f"from-{first_batch['doc_id'][0].as_py():012}-{uuid4().hex}.tokens"
    token_dtype = np.dtype("<u2" if encoder.largest_id < 1 << 16 else "<u4")

    with fs.open_output_stream(f"{path}/{filename}") as file:
        doc_ids, lengths = [], []
        for batch in chain([first_batch], text_batches):
            token_ids, token_counts = encoder.encode(batch["text"])
            file.write(token_ids.astype(token_dtype).tobytes())
            doc_ids.append(np.array(batch["doc_id"]))
            lengths.append(token_counts)
        doc_ids, boundaries = np.concatenate(doc_ids), counts_to_offsets(
            np.concatenate(lengths)
        )
        encoded_indexes = [
            EliasFano.encode(values.view(np.uint64)).to_bytes()
            for values in (boundaries, doc_ids - doc_ids[0])
        ]
        section_sizes = (
            boundaries[-1] * token_dtype.itemsize,
            *map(len, encoded_indexes),
        )
        file.write(
            b"".join(
                [
                    *encoded_indexes,
                    struct.pack(
                        _FOOTER_FORMAT,
                        *section_sizes,
                        doc_ids[0],
                        token_dtype.itemsize,
                        _MAGIC,
                    ),
                ]
            )
        )

    yield pa.record_batch(
        {
            "file": [filename],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "documents": [len(doc_ids)],
            "tokens": boundaries[-1:],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for read_task in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{read_task['file']}") as file:
            yield from _read_document_batches(TokenShard(file), read_task["start"])


def _read_document_batches(
    shard: TokenShard, shard_start: int
) -> Iterator[pa.RecordBatch]:
    for batch_start in range(0, len(shard), _DOCUMENTS_PER_BATCH):
        batch_stop = min(batch_start + _DOCUMENTS_PER_BATCH, len(shard))
        doc_ids = shard.doc_ids(batch_start, batch_stop)
        boundaries = shard.boundaries(batch_start, batch_stop)
        for start, stop in split_by_weight(np.diff(boundaries), _TOKEN_IDS_PER_BATCH):
            offsets = boundaries[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        shard.ids(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE),
                        offsets - offsets[0],
                    ),
                }
            )


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, with the scheme and host that Spark resolves for it."""
    fs, path = hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()
