"""Count tokens per document in flat token files that have no index.

These files contain only token ids, with an end id after each document. Files are split into blocks regardless of
document boundaries, and tasks search the blocks for end ids. A prefix scan over one summary row per block then gives
the number of preceding documents and the last one's end offset, so a document may span any number of blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    ceil,
    col,
    explode,
    lit,
    posexplode,
    sequence,
)

from tallyward.llm.arrays import Batches
from tallyward.llm.prefix_scan import with_exclusive_scan
from tallyward.llm.task_files import open_file
from tallyward.plans.lineage import stage
from tallyward.session import parallelism


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the URI (``file``) and size (``n_bytes``) of the files in a folder, without reading their contents."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        col("_metadata.file_path").alias("file"), col("length").alias("n_bytes")
    )


def count_tokens(
    files: DataFrame, end_id: int, id_type: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document in ``files``: ``file``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated``.

    ``ordinal`` is the document index and ``start`` its token offset, both zero-based within the file. ``n_tokens``
    includes the end id, so it is 1 for an empty document. Ids after a file's last end id form a document with
    ``terminated`` set to false.

    ``files`` has the schema of :func:`list_token_files`. Duplicate files are read once, and rows with a null and extra
    columns are ignored. Empty files or empty input produce no rows. A file truncated mid-id raises an error.
    """
    block_bytes = block_tokens * np.dtype(id_type).itemsize
    last_block = ceil(col("n_bytes") / block_bytes) - 1
    blocks = (
        files.select("file", col("n_bytes").cast("bigint"))
        .filter(col("file").isNotNull() & (col("n_bytes") > 0))
        .withColumn("block", explode(sequence(lit(0), last_block)))
        .repartition(parallelism(files.sparkSession), "file", "block")
        .distinct()
    )
    find_ends = partial(
        _find_document_ends,
        end_id=end_id,
        id_type=np.dtype(id_type),
        block_tokens=block_tokens,
    )
    ends_df = stage(
        blocks.mapInArrow(
            find_ends, "file string, block long, ends array<long>, cut_short boolean"
        ),
        "ends",
    )

    summaries = ends_df.select(
        "file",
        "block",
        F.size("ends").alias("n_ends"),
        array_max("ends").alias("last_end"),
    )
    scans = {"earlier_documents": (F.sum, "n_ends"), "earlier_end": (F.max, "last_end")}
    joined_df = ends_df.join(
        with_exclusive_scan(summaries, ["file"], ["block"], scans), ["file", "block"]
    )
    starts = F.slice(array_prepend("ends", col("earlier_end")), 1, col("n_ends")).alias(
        "starts"
    )
    document_spans = posexplode(arrays_zip(starts, "ends")).alias("place", "span")
    return joined_df.select(
        "file", "earlier_documents", "n_ends", "cut_short", document_spans
    ).select(
        "file",
        (col("earlier_documents") + col("place")).alias("ordinal"),
        col("span.starts").alias("start"),
        (col("span.ends") - col("span.starts")).alias("n_tokens"),
        (~col("cut_short") | (col("place") < col("n_ends") - 1)).alias("terminated"),
    )


def _find_document_ends(
    batches: Batches, end_id: int, id_type: np.dtype, block_tokens: int
) -> Batches:
    """For each block, yield the exclusive end offsets, relative to the file, of the documents that end in it."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        n_tokens, trailing_bytes = divmod(row["n_bytes"], id_type.itemsize)
        if trailing_bytes:
            raise ValueError(
                f"{row['file']} ends inside an id of {id_type.itemsize} bytes"
            )
        block_start = row["block"] * block_tokens
        size = min(block_tokens, n_tokens - block_start)
        with open_file(row["file"]) as stream:
            ids = np.frombuffer(
                stream.read_at(size * id_type.itemsize, block_start * id_type.itemsize),
                id_type,
                size,
            )
        is_end = ids == end_id
        is_unterminated = bool(block_start + size == n_tokens and not is_end[-1])
        is_end[-1] |= is_unterminated
        ends = pa.array(
            [block_start + 1 + np.flatnonzero(is_end)], pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {
                "file": [row["file"]],
                "block": [row["block"]],
                "ends": ends,
                "cut_short": [is_unterminated],
            }
        )
