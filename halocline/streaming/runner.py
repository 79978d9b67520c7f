"""Stream new rows from tables and apply each micro-batch to the warehouse exactly once.

Rows arrive in two ways. Files added to a table's first directory are read by Spark's file source.
Rows appended by jobs go to directories that become visible only once committed, so the stream also
monitors the commit log, and each micro-batch reads the rows appended since the previous one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halocline.operators.columns import union_by_name
from halocline.plans.compaction import compact
from halocline.runtime import scratch
from halocline.sources.storage import StoragePath
from halocline.sources.warehouse import COMMITS, TableFiles, Warehouse

IDLE_SECONDS = 30

# By default, the file source ignores files more than a week older than the latest one.
UNLIMITED_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class RewrittenTableError(RuntimeError):
    """A source table had a non-append change, so new rows cannot be distinguished from existing ones."""


@dataclass(frozen=True)
class TableStream:
    """A stream over ``tables`` in ``data_dir``, checkpointed in ``warehouse`` under ``name``.

    If ``warehouse`` has its own data for a table, that version of the table is read instead.
    """

    name: str
    tables: Sequence[str]
    data_dir: str
    warehouse: Warehouse
    files_per_batch: int | None = None
    follow: bool = False

    def apply(
        self,
        transform: Callable[..., DataFrame],
        stage: Callable[[Warehouse, DataFrame], dict[str, TableFiles]],
    ) -> Warehouse:
        """Materialize ``transform`` of the tables' new rows once per micro-batch, and commit what ``stage`` writes."""

        def commit_batch(
            snapshot: Warehouse, input_dfs: list[DataFrame], progress: dict
        ) -> None:
            with scratch(snapshot.spark) as materialize:
                snapshot.publish(
                    stage(snapshot, materialize(transform(*input_dfs))), progress
                )

        return self.run(commit_batch)

    def run(
        self, batch_handler: Callable[[Warehouse, list[DataFrame], dict], object]
    ) -> Warehouse:
        """Call ``batch_handler`` for each micro-batch and return the final warehouse snapshot.

        The handler receives the latest snapshot, each table's new rows, and progress metadata for its last commit.
        If Spark replays a batch after a restart, it is skipped when that metadata has already been committed.
        """
        spark = self.warehouse.spark
        root = str(self.warehouse.root)
        checkpoint = f"{root}/_streams/{self.name}"
        initial_snapshot = (
            self.warehouse if self.warehouse.version else self.warehouse.commit()
        )
        sources = self._sources(
            initial_snapshot, initial_snapshot.notes.get(checkpoint)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            snapshot = Warehouse(spark, root)
            progress = snapshot.notes.get(checkpoint)
            if progress and batch_id <= progress["batch"]:
                return
            input_dfs, offsets = [], {}
            for table, source in self._sources(snapshot, progress).items():
                manifest = source.files(table)
                last_offset = progress["reached"][table][1] if progress else 0
                df = batch_df.filter(f"{table} IS NOT NULL").select(f"{table}.*")
                input_dfs.append(
                    union_by_name([df, source.read_appended(table, last_offset)])
                    if manifest.appended_at > last_offset
                    else df
                )
                offsets[table] = [
                    manifest.parts[0],
                    max(manifest.appended_at, last_offset),
                ]
            # The stream's own commits also trigger micro-batches, so skip those with no new data.
            if (
                not progress
                or offsets != progress["reached"]
                or not batch_df.dropna("all").isEmpty()
            ):
                batch_handler(
                    snapshot,
                    input_dfs,
                    {checkpoint: {"batch": batch_id, "reached": offsets}},
                )
                if self.follow:
                    compact(Warehouse(spark, root))

        streams = [
            self._first_folder(source, table) for table, source in sources.items()
        ]
        streams += [self._commits(directory) for directory in (self.data_dir, root)]
        query = (
            union_by_name(streams)
            .select(*self.tables)
            .writeStream.option("checkpointLocation", checkpoint)
            .trigger(
                **(
                    {"processingTime": f"{IDLE_SECONDS} seconds"}
                    if self.follow
                    else {"availableNow": True}
                )
            )
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return Warehouse(spark, root)

    def _sources(
        self, snapshot: Warehouse, progress: dict | None
    ) -> dict[str, Warehouse]:
        input_warehouse = Warehouse(snapshot.spark, self.data_dir)
        sources = {}
        for table in self.tables:
            has_own_data = table in snapshot.written_tables() and any(
                map(snapshot.owns, snapshot.files(table).parts)
            )
            sources[table] = snapshot if has_own_data else input_warehouse
            manifest = sources[table].files(table)
            if manifest.is_updated:
                raise RewrittenTableError(
                    f"Table {table} is updated by key, so it cannot be streamed."
                )
            if progress and manifest.parts[0] != progress["reached"][table][0]:
                raise RewrittenTableError(
                    f"Table {table} was rewritten. Start the stream in a new output folder."
                )
        return sources

    def _first_folder(self, source: Warehouse, table: str) -> DataFrame:
        reader = source.spark.readStream.schema(source.read(table).schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        parent_dir, name = source.files(table).parts[0].rsplit("/", 1)
        # Use a glob so that the path can be either a single file or a directory.
        return reader.parquet(f"{parent_dir}/{{{name}}}").selectExpr(
            f"struct(*) AS {table}"
        )

    def _commits(self, root: str) -> DataFrame:
        spark = self.warehouse.spark
        reader = (
            spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("maxFileAge", UNLIMITED_FILE_AGE)
        )
        return reader.load(f"{StoragePath(spark, root)}/{COMMITS}/*.json").select(
            "path"
        )


def get_new_unique_rows(
    warehouse: Warehouse, table: str, df: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate rows by ``id_column`` and exclude IDs that already exist in the table.

    Unlike streaming ``dropDuplicates``, this combines duplicates before the shuffle and keeps no unbounded state.
    """
    deduplicated_df = df.dropDuplicates([id_column])
    if not warehouse.has(table):
        return deduplicated_df
    # Semi-join on the batch's IDs first; a direct anti-join would shuffle the whole table for every batch.
    existing_ids_df = (
        warehouse.read(table)
        .select(id_column)
        .join(deduplicated_df.select(id_column), id_column, "left_semi")
    )
    return deduplicated_df.join(existing_ids_df, id_column, "left_anti")
