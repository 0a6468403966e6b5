"""Extract, inspect and copy whole files in a landing folder, running on the executors.

Task code lives in nested functions, which are serialized by value, so executors do not need this package installed.
"""

import hashlib
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from tallyward.paths import HadoopPath
from tallyward.session import parallelism


def extract_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as UTF-8 to ``<folder>/<file_name>``, from the executors.

    Each file is written to a hidden temporary path and then renamed, so readers never see a partial file and
    task retries are idempotent.
    """
    target = HadoopPath(files.sparkSession, folder)
    target.make_folder()
    uri = target.as_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["content"], strict=True
            ):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a plain file name")
                tmp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(tmp_path) as stream:
                    stream.write(content.as_py().encode())
                fs.move(tmp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    written_files = files.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()


def read_csv_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV file's ``file_name``, ``received_at`` (mtime) and SHA-256 ``digest`` (null for empty files)."""
    uri = HadoopPath(spark, folder).as_uri()
    fs, root = FileSystem.from_uri(uri)
    # List the files with PyArrow because Spark's file sources skip empty files.
    entries = [
        {"file_name": entry.base_name, "received_at": entry.mtime}
        for entry in fs.get_file_info(FileSelector(root))
        if entry.is_file
        and entry.extension == "csv"
        and not entry.base_name.startswith(".")
    ]
    schema = pa.schema(
        {"file_name": pa.string(), "received_at": pa.timestamp("us", "UTC")}
    )

    def hash_file(name: str) -> str | None:
        with fs.open_input_file(f"{root}/{name}") as stream:
            return (
                hashlib.file_digest(stream, "sha256").hexdigest()
                if stream.size()
                else None
            )

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "digest",
                pa.array(map(hash_file, batch["file_name"].to_pylist()), pa.string()),
            )

    files = spark.createDataFrame(pa.Table.from_pylist(entries, schema)).repartition(
        parallelism(spark)
    )
    return files.mapInArrow(
        add_digests, "file_name string, received_at timestamp, digest string"
    )


def copy_files(files: DataFrame, source: str, target: str) -> None:
    """Copy each row's ``<source>/<file_name>`` byte for byte to ``<target>/<subfolder>/<file_name>``."""
    src_uri, dst_uri = (
        HadoopPath(files.sparkSession, folder).as_uri() for folder in (source, target)
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (src_fs, src_root), (dst_fs, dst_root) = map(
            FileSystem.from_uri, (src_uri, dst_uri)
        )
        for batch in batches:
            for name, subfolder in zip(*batch.to_pydict().values(), strict=True):
                dst_fs.create_dir(folder := f"{dst_root}/{subfolder}")
                tmp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
                with src_fs.open_input_file(
                    f"{src_root}/{name}"
                ) as src, dst_fs.open_output_stream(tmp_path) as dst:
                    shutil.copyfileobj(src, dst)
                dst_fs.move(tmp_path, f"{folder}/{name}")
            yield batch

    files_to_copy = files.select("file_name", "subfolder").repartition(
        parallelism(files.sparkSession)
    )
    files_to_copy.mapInArrow(copy_partition, files_to_copy.schema).write.format(
        "noop"
    ).mode("append").save()
