"""Base class for streaming jobs: file sources, checkpointing, and replay of stored feeds."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from caseload import schemas, storage
from caseload.ledger import JobRun
from caseload.session import CONCURRENT_WRITER_SETTINGS, run_concurrently, with_defaults
from caseload.sources.tables import read_table

MAX_FILES_PER_BATCH = 10_000
# Streaming state retains every update seen, which is too large for the executor heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Streams Parquet files from input directories to tables under `path`.

    The checkpoint is also stored under `path`, so a new job with the same path resumes where
    the previous one stopped. `feeds` names the tables that are read as streams, and
    `static_inputs` names the tables passed to the constructor after `path`.
    """

    feeds: tuple[str, ...]
    static_inputs: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one input stream per feed."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a restart may retry the last batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(
        self, input_dirs: Mapping[str, str], trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query over the unprocessed files in `input_dirs`, which maps feeds to directories.

        The query stops once all available data is processed, unless a `trigger_interval` such as
        '1 minute' is given. State is kept in RocksDB unless the session configures a provider.
        """
        streams = [
            self.spark.readStream.schema(schemas.TABLES[feed])
            .options(maxFilesPerTrigger=MAX_FILES_PER_BATCH, recursiveFileLookup=True)
            .parquet(input_dirs[feed])
            for feed in self.feeds
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with with_defaults(self.spark, ROCKSDB_STATE_STORE_CONFIG):
            return writer.start()

    def catch_up(self, input_dirs: Mapping[str, str]) -> None:
        self.start(input_dirs).awaitTermination()

    def replay(self, data_dir: str, num_chunks: int = 3) -> DataFrame:
        """Replay stored feeds through the job, as in a backfill, and return the result.

        All rows are hash-partitioned into `num_chunks` chunks, regardless of event time. The job
        stops after each chunk and restarts from its checkpoint. Chunks are kept under `path`, so
        calling this again resumes an interrupted backfill and leaves a completed one unchanged.
        """
        replay_dir = f"{self.path}/replay"
        input_dirs = {feed: f"{replay_dir}/inbox/{feed}" for feed in self.feeds}
        run = JobRun(self.spark, f"{replay_dir}/runs")

        def stage_feed(feed: str) -> None:
            df = read_table(self.spark, data_dir, feed)
            chunked_df = df.withColumn(
                "wave", pmod(F.hash(*df.columns), lit(num_chunks))
            )
            with with_defaults(self.spark, CONCURRENT_WRITER_SETTINGS):
                chunked_df.write.parquet(
                    f"{replay_dir}/{feed}", mode="overwrite", partitionBy="wave"
                )
            storage.make_folder(self.spark, input_dirs[feed])

        run_concurrently(
            self.spark,
            lambda feed: run.once(feed, partial(stage_feed, feed)),
            self.feeds,
        )
        for chunk_id in range(num_chunks):
            for feed, input_dir in input_dirs.items():
                staged_path = f"{replay_dir}/{feed}/wave={chunk_id}"
                if storage.exists(self.spark, staged_path):
                    storage.rename(self.spark, staged_path, f"{input_dir}/{chunk_id}")
            self.catch_up(input_dirs)
        return self.result()
