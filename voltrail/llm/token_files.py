"""Token ids stored as Arrow IPC files that a trainer can memory-map for zero-copy random access.

Each file is an Arrow stream with a footer that indexes its batches. Each row is one sequence: `input_ids` and
`attention_mask` are fixed-size lists, `doc_ids` lists the documents that end in the sequence, and `doc_ends` holds
their exclusive end offsets. Documents can span sequences; only a file's last sequence is padded.

Each task writes its own uniquely named file, and only files listed in the folder's `manifest` are read, so failed or
duplicate task attempts are harmless.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.llm.batches import DocumentSlice, list_array, map_documents
from voltrail.llm.tokens import ID_TYPE, Vocabulary
from voltrail.scaling.prefix_sums import with_running_total
from voltrail.sources.files import Files
from voltrail.sources.scratch import materialize
from voltrail.sources.shipping import ship_package

SEQUENCES_PER_BATCH = 128


class TokenFile:
    """Reader for one file's sequences. Local files are memory-mapped; remote files are fetched one batch at a time."""

    def __init__(self, uri: str):
        filesystem, path = _locate(uri)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return (
            last_batch_index * SEQUENCES_PER_BATCH
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask (false for padding) as zero-copy views."""
        if not 0 <= index < self._reader.num_record_batches * SEQUENCES_PER_BATCH:
            raise IndexError(f"the file has no sequence {index}")
        batch = self._reader.get_batch(index // SEQUENCES_PER_BATCH)
        row = index % SEQUENCES_PER_BATCH
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of `doc_id`, `start` and `ids`, given the global offset `start` of the file's first token."""
        remainder = np.empty(0, ID_TYPE)
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            attention_mask = (
                batch["attention_mask"].flatten().to_numpy(zero_copy_only=False)
            )
            token_ids = np.concatenate(
                [remainder, batch["input_ids"].flatten().to_numpy()[attention_mask]],
                dtype=ID_TYPE,
            )
            sequence_starts = (
                batch["doc_ends"].value_parent_indices().to_numpy()
                * batch["input_ids"].type.list_size
            )
            bounds = np.concatenate(
                [
                    [0],
                    len(remainder)
                    + sequence_starts
                    + batch["doc_ends"].flatten().to_numpy(),
                ]
            )
            *complete_docs, remainder = np.split(token_ids, bounds[1:])
            id_bytes = pa.array(
                [doc_tokens.tobytes() for doc_tokens in complete_docs], pa.binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + bounds[:-1],
                    "ids": id_bytes,
                }
            )
            start += bounds[-1]


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2_048,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize `docs`, write the token ids to a new `folder` in ascending `doc_id` order, and return the manifest.

    The manifest lists each `file` name, its global token offset (`start`) and its `n_tokens`. Every row is treated
    as a document, and a null or empty text encodes to just the end token. Rows with a null id sort first; rows with
    the same id are ordered by a hash of their text. Empty input produces no token files.
    """
    hadoop_fs = Files(docs.sparkSession)
    if hadoop_fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    hadoop_fs.make_folder(folder)
    uri = hadoop_fs.uri(folder)

    def write_partition(slices: Iterator[DocumentSlice]) -> Iterator[pa.RecordBatch]:
        if (first := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06}-{uuid.uuid4().hex}.arrow"
        filesystem, path = _locate(f"{uri}/{file_name}")
        batcher = _SequenceBatcher(
            sequence_length,
            pad_id,
            np.min_scalar_type(max(vocabulary.largest_id, pad_id)),
        )
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, batcher.schema
        ) as writer:
            for batch in batcher.of(
                (doc_ids, *vocabulary.encode(texts))
                for doc_ids, texts in chain([first], slices)
            ):
                writer.write_batch(batch)
        yield pa.record_batch(
            {
                "part": [partition_id],
                "file": [file_name],
                "n_tokens": [batcher.n_tokens],
            }
        )

    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    written_files = materialize(
        map_documents(
            sorted_docs, write_partition, "part bigint, file string, n_tokens bigint"
        )
    )
    with_offsets = with_running_total(
        written_files, "part", ["file"], "n_tokens", "end"
    )
    with_offsets.selectExpr(
        "file", "end - n_tokens AS start", "n_tokens"
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string, start bigint, n_tokens bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files into one row per document: `doc_id`, `start` and `ids` (little-endian uint32)."""
    ship_package(spark)
    manifest = read_manifest(spark, folder)
    uri = Files(spark).uri(folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenFile(f"{uri}/{entry['file']}").documents(entry["start"])

    partitioned_by_file = manifest.repartitionByRange(max(1, manifest.count()), "start")
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


class _SequenceBatcher:
    """Splits a stream of documents into batches of fixed-length sequences, tracking the total in `n_tokens`."""

    def __init__(self, length: int, pad_id: int, id_type: np.dtype):
        self._length = length
        self._pad_id = pad_id
        self._id_type = id_type
        self.n_tokens = 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )

    def of(
        self, encoded_slices: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches from slices of (document ids, token ids, token bounds per document)."""
        tokens_per_batch = SEQUENCES_PER_BATCH * self._length
        doc_ids = pa.array([], pa.int64())
        token_ids = np.empty(0, ID_TYPE)
        ends = np.empty(0, np.int64)
        for new_doc_ids, new_token_ids, bounds in encoded_slices:
            doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
            ends = np.concatenate([ends, len(token_ids) + bounds[1:]])
            token_ids = np.concatenate([token_ids, new_token_ids])
            self.n_tokens += len(new_token_ids)
            while len(token_ids) >= tokens_per_batch:
                n_complete = int(np.searchsorted(ends, tokens_per_batch, side="right"))
                yield self._batch(
                    doc_ids[:n_complete],
                    token_ids[:tokens_per_batch],
                    ends[:n_complete],
                )
                doc_ids = doc_ids[n_complete:]
                token_ids = token_ids[tokens_per_batch:]
                ends = ends[n_complete:] - tokens_per_batch
        if len(token_ids):
            yield self._batch(doc_ids, token_ids, ends)

    def _batch(
        self, doc_ids: pa.Array, token_ids: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        padded = np.pad(
            token_ids.astype(self._id_type),
            (0, -len(token_ids) % self._length),
            constant_values=self._pad_id,
        )
        attention_mask = np.repeat(
            [True, False], [len(token_ids), len(padded) - len(token_ids)]
        )
        list_offsets = np.searchsorted(
            ends, np.arange(0, len(padded) + 1, self._length), side="right"
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(attention_mask), self._length),
            list_array(doc_ids, list_offsets),
            list_array(((ends - 1) % self._length + 1).astype(np.int32), list_offsets),
        ]
        return pa.record_batch(columns, self.schema)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
