"""Configure and start streaming queries: sources, sinks, checkpoints and state stores."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallyward.schema import INPUT_SCHEMAS
from tallyward.session import configured, parallelism, is_single_node
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.csv_folder import CSV_GLOB, scanned_file_name
from tallyward.sources.store import Store

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def calendar_state_config() -> dict[str, str]:
    """Return Spark config for state keyed by month or day. Tasks pre-aggregate, so a few partitions are enough."""
    return {"spark.sql.shuffle.partitions": "4"}


def provider_state_config(spark: SparkSession) -> dict[str, str]:
    """Return Spark config for state that grows with the provider count: off-heap RocksDB with changelog checkpointing.

    Each partition is a separate RocksDB instance that Spark never coalesces, so a single node gets only one per core.
    """
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_single_node(spark)
        else parallelism(spark)
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@dataclass(frozen=True)
class Feed:
    """A stream's source folder and the store that it writes to.

    Checkpoints are kept in the store under the stream's name, so restarting a stream resumes it. Without a trigger
    ``interval`` such as ``"5 minutes"``, the stream processes all available data and then stops.
    """

    inbox: str
    store: Store
    settings: Settings = DEFAULTS
    interval: str | None = None
    files_per_batch: int = 50_000

    def read(self, table_name: str) -> DataFrame:
        """Stream the Parquet files under the inbox recursively, using the given input table's schema."""
        return (
            self._reader()
            .schema(INPUT_SCHEMAS[table_name])
            .parquet(self.inbox, recursiveFileLookup=True)
        )

    def csv_arrivals(self) -> DataFrame:
        """Stream the ``file_name`` of each CSV file that arrives in the inbox, without opening the files."""
        reader = self._reader().schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return reader.load(self.inbox, "binaryFile", pathGlobFilter=CSV_GLOB).select(
            scanned_file_name()
        )

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        config: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume the named stream, with optional Spark config overrides."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", str(self.store.root / "_streams" / name)
        )
        # A query copies the session config when it starts, so the overrides only need to apply during start().
        with configured(self.store.spark, config or {}):
            return writer.start()

    def _reader(self) -> DataStreamReader:
        # The default maxFileAge would skip a file that is moved in with a modification time over a week old.
        return self.store.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


Stream = Callable[[Feed], StreamingQuery]
