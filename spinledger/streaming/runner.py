"""Sources, checkpoints and sinks for a streaming job."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spinledger.jobs.running import start_job
from spinledger.session import default_settings, is_local_master
from spinledger.sources import files
from spinledger.sources.outputs import Location
from spinledger.sources.store import FolderStore, Source
from spinledger.sources.upserts import UpsertTable

Transform = Callable[[DataFrame], DataFrame]

# Split a large backlog into micro-batches, so that a failure loses at most one batch of work.
FILES_PER_BATCH = 5_000

# Without a watermark, state is never evicted, so keep it on disk.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = Lock()


class StreamJob:
    """A streaming job that maintains ``<output>/<name>/result`` and a checkpoint next to it."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: Location,
        name: str,
        input_tables: Sequence[str],
        files_per_batch: int,
        every: str | None,
    ):
        self.store, output_folder = start_job(spark, source, output, input_tables)
        if not isinstance(self.store, FolderStore):
            raise TypeError("a streaming job needs a folder of tables as its source")
        job_dir = self.home = output_folder.claim(name)
        self._checkpoint = files.join_path(job_dir, "checkpoint")
        if files.list_dir(spark, job_dir) and not files.exists(spark, self._checkpoint):
            raise FileNotFoundError(
                f"{job_dir} has lost its checkpoint; start again in a new output"
            )
        self._spark = spark
        self._files_per_batch = files_per_batch
        self._every = every

    def stream(self, table_name: str) -> DataFrame:
        """Read a source table as a stream."""
        return self.store.stream(table_name, self._files_per_batch)

    def table(
        self, name: str, template_df: DataFrame, keys: Sequence[str]
    ) -> UpsertTable:
        """Open a table in the job's directory with the schema of ``template_df``."""
        return UpsertTable(
            self._spark, files.join_path(self.home, name), template_df.schema, keys
        )

    def for_each_batch(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``batch_fn`` with each micro-batch and its ID. A restart may replay the last one."""
        self._run(stream_df.writeStream.foreachBatch(batch_fn))

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregation, writing only the groups that each batch changes."""
        table = self.table("result", aggregated_df, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == table.last_batch():
                # Spark commits state only when the batch is consumed, so evaluate replays too.
                batch_df.write.format("noop").mode("append").save()
            table.upsert(batch_df, batch_id)

        self._run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
        return table.read()

    def merge(
        self,
        stream_df: DataFrame,
        keys: Sequence[str],
        aggregate_fn: Transform,
        merge_fn: Transform,
    ) -> DataFrame:
        """Aggregate each micro-batch and merge it into the result table.

        ``aggregate_fn`` reduces a batch to one row per key, and ``merge_fn`` combines that with the
        existing row. The table is the only state, and each batch runs as a regular query with AQE.
        """
        empty_df = self._spark.createDataFrame([], stream_df.schema).limit(0)
        table = self.table("result", aggregate_fn(empty_df), keys)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.merge(aggregate_fn(batch_df), batch_id, merge_fn)

        self.for_each_batch(stream_df, merge_batch)
        return table.read()

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        # A query copies the session config when it starts.
        with _start_lock, default_settings(
            self._spark, _get_state_store_conf(self._spark)
        ):
            query = (
                writer.option("checkpointLocation", self._checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store config.

    State partitions are never coalesced, so local mode defaults to one per core.
    """
    sc = spark.sparkContext
    if not is_local_master(sc.master):
        return ROCKSDB_STATE_CONF
    return {
        **ROCKSDB_STATE_CONF,
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
    }
