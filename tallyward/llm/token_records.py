"""Store token ids as length-delimited binary records that a trainer can read in any order and verify.

A folder contains pairs of record and index files, plus a manifest. All numbers are little-endian.

``part-*.records``
    For each document: the payload length (8 bytes), the checksum of that length (4), the payload, and its checksum
    (4). Checksums are CRC-32s, masked (rotated and offset) to stay effective on data that itself contains CRCs. The
    payload is the ``doc_id`` (8), its not-null flag (1), the token id width (1) and the token ids.
``part-*.index``
    The byte offset of each record, followed by the size of the record file (8 bytes each).
``_manifest``
    A Parquet table with each pair's ``name``, ``n_records``, ``n_tokens`` and ``first_token``. It is written last, so
    a folder without it is incomplete.
"""

import struct
import zlib
from collections.abc import Iterable
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tallyward.llm.arrays import (
    Batches,
    list_array,
    lengths_to_offsets,
    chunk_by_weight,
)
from tallyward.llm.prefix_scan import with_exclusive_scan
from tallyward.llm.resident import SelfContainedBroadcast
from tallyward.llm.task_files import create_file, open_file
from tallyward.llm.tokenizing import TextEncoder
from tallyward.llm.workspace import workspace
from tallyward.paths import HadoopPath
from tallyward.session import parallelism

_LENGTH, _CHECKSUM, _DOCUMENT = "<Q", "<I", "<q?B"
_LENGTH_BYTES, _CHECKSUM_BYTES, _DOCUMENT_BYTES = map(
    struct.calcsize, (_LENGTH, _CHECKSUM, _DOCUMENT)
)
_RECORD_OVERHEAD_BYTES = _LENGTH_BYTES + _DOCUMENT_BYTES + 2 * _CHECKSUM_BYTES
_MASK_OFFSET = 0xA282EAD8
_READ_BYTES = 4 << 20

_FILE_SCHEMA = "task int, name string, n_records long, n_tokens long, id_bytes int"
_RECORD_SCHEMA = "doc_id long, file string, start long, n_tokens long, ids_crc32 long, ids array<int>"


class CorruptRecord(ValueError):
    """Raised when a record or index fails length or checksum validation."""


def write_records(
    docs: DataFrame, folder: str, encoder: TextEncoder, blocks_per_file: int = 64
) -> None:
    """Tokenize each row and write it as a record to an empty or new ``folder``, in ascending ``doc_id`` order.

    File names sort in record order, and each file holds at most ``blocks_per_file`` blocks of about 4 MiB of text.

    Null and empty texts produce only the end id. Null ids sort first, rows with the same id are ordered by text, and
    duplicate rows are kept. Other columns are ignored. Empty input produces an empty manifest. A text is never split
    across records.
    """
    spark = docs.sparkSession
    root = HadoopPath(spark, folder)
    if root.count("*"):
        raise FileExistsError(f"{folder} is not empty")
    root.make_folder()
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    broadcast_encoder = SelfContainedBroadcast(spark, encoder)
    write_partition = partial(
        _write_files,
        folder=root.as_uri(),
        encoder=broadcast_encoder,
        blocks_per_file=blocks_per_file,
    )
    with workspace(spark, "token-records") as work:
        files = work.table(sorted_df.mapInArrow(write_partition, _FILE_SCHEMA))
        manifest = with_exclusive_scan(
            files, [], ["task", "name"], {"first_token": (F.sum, "n_tokens")}
        )
        manifest.drop("task").write.parquet(str(root / "_manifest" / "files"))


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records in a folder as ``doc_id``, ``file``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the record's global token offset, and ``ids_crc32`` is the CRC-32 of the ids as 32-bit integers,
    regardless of their stored width. With ``shuffle_seed``, files and the records within each are read in random
    order using the index. Corrupt data raises :class:`CorruptRecord` with the file name.
    """
    root = HadoopPath(spark, folder)
    sort_key = (
        col("name") if shuffle_seed is None else xxhash64("name", lit(shuffle_seed))
    )
    manifest = spark.read.parquet(str(root / "_manifest" / "files"))
    files = manifest.repartitionByRange(
        parallelism(spark), sort_key
    ).sortWithinPartitions(sort_key)
    return files.mapInArrow(
        partial(_read_files, folder=root.as_uri(), seed=shuffle_seed), _RECORD_SCHEMA
    )


def frame_record(payload: bytes) -> bytes:
    """Wrap a payload in its length prefix and checksums for storage."""
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def _write_files(
    batches: Batches,
    folder: str,
    encoder: SelfContainedBroadcast[TextEncoder],
    blocks_per_file: int,
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    id_type = encoder.value.id_type
    encoded = enumerate(encoder.value.encode_blocks(batches))
    for file_number, blocks in groupby(
        encoded, lambda indexed_block: indexed_block[0] // blocks_per_file
    ):
        name = f"part-{partition_id:07d}-{file_number:05d}"
        sizes = _write_indexed_file(
            f"{folder}/{name}", (block for _, block in blocks), id_type
        )
        n_tokens = (
            sum(sizes) - _RECORD_OVERHEAD_BYTES * len(sizes)
        ) // id_type.itemsize
        counts = {
            "n_records": [len(sizes)],
            "n_tokens": [n_tokens],
            "id_bytes": np.int32([id_type.itemsize]),
        }
        yield pa.record_batch(
            {"task": np.int32([partition_id]), "name": [name]} | counts
        )


def _write_indexed_file(
    stem: str, blocks: Iterable[tuple], id_type: np.dtype
) -> list[int]:
    """Write one record file and its index, and return the record sizes in bytes."""
    sizes = []
    with create_file(f"{stem}.records") as stream:
        for block, ids, offsets in blocks:
            sequences = np.split(ids.astype(id_type), offsets[1:-1])
            records = [
                frame_record(
                    struct.pack(
                        _DOCUMENT, doc_id or 0, doc_id is not None, id_type.itemsize
                    )
                    + sequence.tobytes()
                )
                for doc_id, sequence in zip(block["doc_id"].to_pylist(), sequences)
            ]
            stream.write(b"".join(records))
            sizes += map(len, records)
    with create_file(f"{stem}.index") as stream:
        stream.write(lengths_to_offsets(sizes).astype("<u8").tobytes())
    return sizes


def _read_files(batches: Batches, folder: str, seed: int | None) -> Batches:
    for file in (file for batch in batches for file in batch.to_pylist()):
        stem = f"{folder}/{file['name']}"
        with open_file(f"{stem}.index") as index_file, open_file(
            f"{stem}.records"
        ) as records_file:
            offsets = np.frombuffer(index_file.read(), "<i8", index_file.size() // 8)
            if (
                len(offsets) != file["n_records"] + 1
                or offsets[-1] != records_file.size()
            ):
                raise CorruptRecord(
                    f"the records and index of {stem} are not of the size that was written"
                )
            sizes = np.diff(offsets)
            n_tokens = (sizes - _RECORD_OVERHEAD_BYTES) // file["id_bytes"]
            starts = file["first_token"] + lengths_to_offsets(n_tokens)
            order = np.arange(len(sizes))
            if seed is not None:
                np.random.default_rng([seed, file["first_token"]]).shuffle(order)
            for start, stop in chunk_by_weight(sizes[order], _READ_BYTES):
                indices = order[start:stop]
                doc_ids, sequences = zip(
                    *(
                        _parse_record(record, stem)
                        for record in _fetch_records(records_file, offsets, indices)
                    )
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "file": [file["name"]] * len(indices),
                        "start": starts[indices],
                        "n_tokens": n_tokens[indices],
                        "ids_crc32": [zlib.crc32(sequence) for sequence in sequences],
                        "ids": list_array(
                            np.concatenate(sequences),
                            lengths_to_offsets(n_tokens[indices]),
                        ),
                    }
                )


def _fetch_records(
    records_file: pa.NativeFile, offsets: np.ndarray, indices: np.ndarray
) -> Iterable[bytes]:
    """Yield the records at ``indices``, coalescing each run of consecutive records into a single read."""
    for run in np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1):
        bounds = offsets[run[0] : run[-1] + 2].tolist()
        data = records_file.read_at(bounds[-1] - bounds[0], bounds[0])
        yield from (
            data[start - bounds[0] : end - bounds[0]]
            for start, end in zip(bounds, bounds[1:])
        )


def _parse_record(record: bytes, stem: str) -> tuple[int | None, np.ndarray]:
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if frame_record(payload) != record:
        raise CorruptRecord(
            f"a record of {stem}.records does not match its length or checksums"
        )
    doc_id, has_id, id_bytes = struct.unpack_from(_DOCUMENT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{id_bytes}", offset=_DOCUMENT_BYTES
    ).astype("<i4")
