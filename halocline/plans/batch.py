"""A batch of delivered files, validated against the warehouse but not yet written to it.

Processing is set-based, but gives the same result as loading the files sequentially. Each file is read once
into a scratch table, and decoded unless its name is in the ledger. The metadata columns determine file
statuses and schema evolution, the array columns are exploded into table rows, and the raw bytes are
archived. Only counts and column names are collected to the driver.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from halocline.functions.sql import (
    is_one_of,
    literal,
    literal_list,
    aliased_columns,
    quoted,
)
from halocline.operators.arrays import (
    as_numbers,
    as_texts,
    cast_or_null,
    explode_cells,
    repeat_each,
)
from halocline.operators.columns import (
    with_expressions,
    union_by_name,
    add_missing_columns,
)
from halocline.operators.inspection import (
    PRELOAD_ARRIVAL,
    BASE_STATUS_SQL,
    ArrivalOrder,
    inspect_files,
    aggregate_file_slices,
    with_validation_errors,
    with_load_status,
)
from halocline.operators.merge import MAX_FLAT_COLUMNS, UnpivotedColumns
from halocline.operators.skew import salted_join
from halocline.runtime import (
    Materializer,
    broadcast_if_small,
    materialize,
    create_local_dataframe,
    together,
    will_broadcast,
)
from halocline.schema import (
    ARCHIVE,
    FILE_KINDS,
    KEY_TYPES,
    LEDGER,
    QUARANTINE,
    SOURCE_FILE,
    TABLE_KEYS,
    WAITING,
    FileKind,
)
from halocline.sources.deliveries import (
    CONTENT_COLUMNS,
    FILE_IDENTITY_KEY,
    filter_by_kind,
    read_and_decode,
    repartition_files,
)
from halocline.sources.warehouse import Warehouse

MIN_ROWS_PER_TASK = 25_000

# Warehouse folder for files too large to store inline in a column.
FILE_COPIES = "file_copies"

_FILE_METADATA_COLUMNS = [
    "file_id",
    *FILE_IDENTITY_KEY,
    "size",
    "kind",
    "arrival",
    "known",
    "put_away",
    "outage",
    "slices",
]
_RETRY_COLUMNS = ["attempts", "read_error"]
_LOADED_ROW_COUNT_EXPRS = {
    "record_rows": "if(status = 'loaded', record_rows, 0)",
    "level_rows": "if(status = 'loaded', record_rows * level_count, 0)",
}
_OUTCOME_COLUMNS = ["status", "reason", "message", *_LOADED_ROW_COUNT_EXPRS]


class IncomingColumn(NamedTuple):
    """A column in the loaded files, with the arrival order and data type from the first file that contains it."""

    arrival: ArrivalOrder
    table: str
    name: str
    data_type: str
    meets_text: bool


class Batch:
    """The load plan for a set of delivered files.

    Args:
        kinds: File kinds to load. If this is a subset of all kinds, other deliveries are ignored.
        by_kind: Order files by kind first, so metadata loads before profiles; otherwise only by ``file_id``.
        keep: Materializes intermediate results, which must remain available while the report or rows are in use.
        unsettled: Skip reading the archive and quarantine, because the caller knows the files are in neither.

    Attributes:
        tables: Target tables for these file kinds.
        report: One row per delivery with its ``status``, ``record_rows``, ``level_rows``, any validation error or
            read failure (``outage``), and whether this exact file is already archived or quarantined (``put_away``).
        counts: The report aggregated by kind and status.
        new_columns: Columns to add to the target tables, in the order they are added.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries: DataFrame,
        kinds: Collection[FileKind] = FILE_KINDS,
        by_kind: bool = True,
        keep: Materializer = materialize,
        unsettled: bool = False,
    ):
        self.warehouse = warehouse
        self._kinds = kinds
        self._keep = keep
        self.deliveries = (
            deliveries
            if set(kinds) == set(FILE_KINDS)
            else filter_by_kind(deliveries, kinds)
        )
        self.tables = [table for table in TABLE_KEYS if self._kinds_of(table)]
        self._history = [] if unsettled else [ARCHIVE, QUARANTINE]
        self._files, self._stored_types = together(
            warehouse.spark, lambda: self._inspect(by_kind), self._read_types
        )
        self._settle()

    def total(self, metric: str, *statuses: str, table: str | None = None) -> int:
        """Sum a metric from `counts` over the given statuses, optionally only for file kinds that feed ``table``."""
        matching_counts = (
            row
            for row in self.counts
            if table is None or row.kind in self._kinds_of(table)
        )
        return sum(row[metric] for row in matching_counts if row.status in statuses)

    def columns(self, table: str) -> dict[str, str]:
        """Return a table's incoming non-key columns, mapped to their target data types."""
        return {
            column.name: self._stored_types[table].get(column.name, column.data_type)
            for column in self._offered
            if column.table == table and column.name not in TABLE_KEYS[table]
        }

    def files(self, *statuses: str) -> DataFrame:
        """Return the files with these statuses that are not yet archived or quarantined, including their raw bytes.

        ``attempts`` is the number of load attempts for the file, and ``read_error`` is its latest read failure.
        """
        first_slices = self._with_outcomes(self._checked.filter("slice = 0"))
        return first_slices.filter(
            f"{is_one_of('status', statuses)} AND (status = 'loaded' OR NOT put_away)"
        )

    def profile_keys(self, table: str, where: str = "true") -> DataFrame:
        """Return the ``file_id`` and profile key of every loaded record for a table."""
        keys = {"platform_number": "floats", "cycle_number": "cycles"}
        files = self._loaded(table).filter(f"first_level = 0 AND {where}")
        return explode_cells(
            files, {"__record": "record_count"}, keys, ["file_id"]
        ).drop("__record")

    def last_profiles(self) -> DataFrame:
        """Return the ``file_id`` and the last record's profile key for each non-empty loaded profile file."""
        files = (
            self._loaded("measurements").filter("record_count > 0").groupBy("file_id")
        )
        last_key = {
            "platform_number": "element_at(floats, -1)",
            "cycle_number": "element_at(cycles, -1)",
        }
        return files.agg(
            *aliased_columns(
                **{
                    name: f"max_by({expr}, first_record)"
                    for name, expr in last_key.items()
                }
            )
        )

    def rows(self, table: str) -> DataFrame:
        """Return a table's rows from the loaded files, cast to the target types and tagged with `SOURCE_FILE`."""
        rows, unpivoted = self.incoming(table)
        if unpivoted:
            rows = unpivoted.write_into(
                rows,
                ["__order", "n_levels"] if table == "measurements" else ["__order"],
            )
        return rows.drop("__order", "__carried")

    def incoming(self, table: str) -> tuple[DataFrame, UnpivotedColumns | None]:
        """Return the merge source for a table: `rows` plus ``__order`` (load order) and ``__carried``.

        ``__carried`` has one flag per entry in `columns`, set if the source file contains that column. With more
        than `MAX_FLAT_COLUMNS` columns, they are omitted from the rows and returned separately, unpivoted.
        """
        columns = self.columns(table)
        files = self._typed_variables(table)
        if len(columns) <= MAX_FLAT_COLUMNS:
            return self._flat_rows(table, files, columns), None
        column_indexes = create_local_dataframe(
            self.warehouse.spark, enumerate(columns), "__slot int, name string"
        )
        variables = files.selectExpr(
            "* EXCEPT (typed, brought)", "explode(typed) AS (name, v)"
        )
        values = {"__number": "v.numbers", "__text": "v.texts"}
        unpivoted = self._explode(
            table,
            variables.join(broadcast_if_small(column_indexes, len(columns)), "name"),
            values,
            "__slot",
        )
        return self._flat_rows(table, files, {}), UnpivotedColumns(unpivoted, columns)

    def _typed_variables(self, table: str) -> DataFrame:
        """Return each loaded file or slice with its variables in target types (``typed``) and column names (``brought``)."""
        is_text = is_one_of(
            "name",
            [
                name
                for name, data_type in self.columns(table).items()
                if data_type == "string"
            ],
        )
        variables_column, slice_filter = (
            ("levels", "true")
            if table == "measurements"
            else ("records", "first_level = 0")
        )
        files = self._loaded(table).filter(slice_filter)
        return files.selectExpr(
            *(
                "record_count",
                "level_count",
                "floats",
                "cycles",
                "first_level AS __first_level",
            ),
            f"file_id AS {SOURCE_FILE}",
            f"{self._first_order()} + first_record AS __first_order",
            f"filter(offered, one -> one.table_name = '{table}').name AS brought",
            f"""transform_values({variables_column}, (name, v) -> struct(
                if({is_text}, {as_texts("v")}, NULL) AS texts,
                if({is_text}, NULL, {as_numbers("v")}) AS numbers)) AS typed""",
        )

    def _flat_rows(
        self, table: str, files: DataFrame, columns: Mapping[str, str]
    ) -> DataFrame:
        presence_flags = f"transform(array({literal_list(columns)}), name -> array_contains(brought, string(name)))"
        values = {
            name: f"typed[{literal(name)}].{'texts' if data_type == 'string' else 'numbers'}"
            for name, data_type in columns.items()
        }
        return _cast_columns(
            self._explode(
                table,
                with_expressions(files, __carried=presence_flags),
                values,
                "__carried",
            ),
            columns,
        )

    def _explode(
        self, table: str, files: DataFrame, values: dict[str, str], extra_column: str
    ) -> DataFrame:
        """Explode the arrays in ``values`` into one row per record or level, with the table key and ``extra_column``."""
        shape, key_arrays, key_columns = (
            {"__record": "record_count"},
            ["floats", "cycles"],
            TABLE_KEYS[table],
        )
        if table == "measurements":
            shape, key_arrays = shape | {"n_levels": "level_count"}, [
                repeat_each(array, "level_count") for array in key_arrays
            ]
        passthrough_columns = [
            SOURCE_FILE,
            "__first_order",
            "__first_level",
            extra_column,
        ]
        rows = explode_cells(
            files,
            shape,
            dict(zip(key_columns, key_arrays)) | values,
            passthrough_columns,
        )
        if table == "measurements":
            rows = with_expressions(rows, n_levels="n_levels + __first_level")
        rows = rows.selectExpr(
            *key_columns,
            *map(quoted, values),
            SOURCE_FILE,
            "__first_order + __record AS __order",
            extra_column,
        )
        return _cast_columns(
            rows, {name: self._stored_types[table][name] for name in key_columns}
        )

    def _inspect(self, by_kind: bool) -> DataFrame:
        ledger = self.warehouse.read(LEDGER, if_absent="filename string").select(
            "filename"
        )
        ledger = with_expressions(self._of_these_names(ledger), known="true")
        rank = (
            f"int(array_position(array({literal_list(kind.name for kind in FILE_KINDS)}), kind))"
            if by_kind
            else "0"
        )
        files = salted_join(
            repartition_files(self.deliveries), ledger, ["filename"], "file_id", "left"
        )
        annotated = with_expressions(
            self._with_history(files),
            arrival=f"struct({rank} AS rank, file_id)",
            known="known IS TRUE",
        )
        read_condition = "kind IS NOT NULL AND NOT (known AND put_away)"
        copy_dir = self.warehouse.new_path(FILE_COPIES)
        decoded = with_expressions(
            read_and_decode(
                annotated,
                read_condition,
                "kind IS NOT NULL AND NOT known",
                copy_dir,
                self._keep,
            ),
            sha256="coalesce(sha2(content, 256), sha256)",
            read_error="coalesce(outage, read_error)",
        )
        return self._keep(
            inspect_files(
                decoded,
                [*_FILE_METADATA_COLUMNS, *_RETRY_COLUMNS, *CONTENT_COLUMNS, "slice"],
            )
        )

    def _with_history(self, files: DataFrame) -> DataFrame:
        """Add ``put_away`` (already archived or quarantined), the attempt number and any previous ``read_error``."""
        if history_tables := self.warehouse.read_existing(self._history).values():
            processed = self._of_these_names(
                union_by_name(
                    table.select(FILE_IDENTITY_KEY) for table in history_tables
                )
            ).distinct()
            files = salted_join(
                files,
                with_expressions(processed, put_away="true"),
                FILE_IDENTITY_KEY,
                "file_id",
                "left",
            )
        if self.warehouse.has(WAITING):
            files = files.join(
                self.warehouse.read(WAITING).select("file_id", *_RETRY_COLUMNS),
                "file_id",
                "left",
            )
        files = add_missing_columns(
            files, {"put_away": "boolean", "attempts": "int", "read_error": "string"}
        )
        return with_expressions(
            files, put_away="put_away IS TRUE", attempts="coalesce(attempts, 0) + 1"
        )

    def _read_types(self) -> dict[str, dict[str, str]]:
        stored = self.warehouse.read_existing(self.tables)
        return {
            table: (
                dict(stored[table].dtypes)
                if table in stored
                else {key: KEY_TYPES[key] for key in TABLE_KEYS[table]}
            )
            for table in self.tables
        }

    def _settle(self) -> None:
        """Resolve each file's status and the columns to add.

        A new numeric column invalidates later files with non-numeric values in it, which can change which file
        introduces another column. Validation therefore repeats until it converges, usually after one pass.
        """
        stored_numeric_columns = {
            (table, name): PRELOAD_ARRIVAL
            for table, types in self._stored_types.items()
            for name, data_type in types.items()
            if data_type != "string"
        }
        has_sliced_files = not self._files.filter("slices > 1").coalesce(1).isEmpty()
        files = (
            self._keep(aggregate_file_slices(self._files, _FILE_METADATA_COLUMNS))
            if has_sliced_files
            else self._files
        )
        previous_conflicts, type_conflicts = None, {}
        while type_conflicts != previous_conflicts:
            previous_conflicts = type_conflicts
            self._checked = with_validation_errors(
                self._files, stored_numeric_columns | previous_conflicts
            )
            self.report = self._keep(
                self._decide(
                    with_validation_errors(
                        files, stored_numeric_columns | previous_conflicts
                    )
                ).hint("rebalance")
            )
            self.counts, self._offered = together(
                self.warehouse.spark, self._count, self._find_columns
            )
            self.new_columns = [
                column
                for column in self._offered
                if column.name not in self._stored_types[column.table]
            ]
            type_conflicts = {
                (column.table, column.name): column.arrival
                for column in self.new_columns
                if column.meets_text and column.data_type != "string"
            }

    def _decide(self, validated: DataFrame) -> DataFrame:
        """Build the report. ``overruled`` flags files whose outcome cannot be derived from their scratch row alone."""
        outcomes = with_expressions(
            with_load_status(validated),
            **_LOADED_ROW_COUNT_EXPRS,
            put_away="put_away AND status != 'loaded'",
            overruled=f"status != {BASE_STATUS_SQL} OR slices > 1",
        )
        return outcomes.select(
            *_FILE_METADATA_COLUMNS,
            *_OUTCOME_COLUMNS,
            "record_count",
            "offered",
            "overruled",
        )

    def _with_outcomes(self, slices: DataFrame) -> DataFrame:
        """Add each file's outcome to its scratch rows. Only the few ``overruled`` files are joined, to avoid a shuffle."""
        base = with_expressions(
            with_expressions(slices, status=BASE_STATUS_SQL), **_LOADED_ROW_COUNT_EXPRS
        )
        override_count = sum(r.overruled for r in self.counts)
        if not override_count:
            return base
        override_struct = f"struct({', '.join(_OUTCOME_COLUMNS)}, if(slices > 1, offered, NULL) AS offered) AS ruling"
        column_count = (
            len(self._offered) if any(row.sliced for row in self.counts) else 0
        )
        overrides = broadcast_if_small(
            self.report.filter("overruled").selectExpr("file_id", override_struct),
            override_count * (1 + column_count),
        )
        outcome_exprs = {
            name: f"coalesce(ruling.{name}, {name})"
            for name in [*_OUTCOME_COLUMNS, "offered"]
        }
        return with_expressions(
            base.join(overrides, "file_id", "left"), **outcome_exprs
        )

    def _of_these_names(self, history: DataFrame) -> DataFrame:
        """Filter a growing history table to this batch's filenames to avoid shuffling it, unless it can be broadcast."""
        if will_broadcast(history):
            return history
        filenames = self._keep(self.deliveries.select("filename").distinct())
        return self._keep(history.join(filenames, "filename", "left_semi"))

    def _count(self) -> list[Row]:
        metrics = aliased_columns(
            files="count(*)",
            rows_loaded="sum(record_rows + level_rows)",
            record_rows="sum(record_rows)",
            to_put_away="count_if(NOT put_away)",
            overruled="count_if(overruled)",
            sliced="count_if(slices > 1)",
            first_id="min(file_id)",
            last_id="max(file_id)",
            most_records="max(record_count)",
        )
        return sorted(
            self.report.groupBy("kind", "status").agg(*metrics).collect(), key=str
        )

    def _find_columns(self) -> list[IncomingColumn]:
        """Collect the columns of loaded files in arrival order, excluding those found only in failed files."""
        first_occurrence = (
            "min(if(status = 'loaded', struct(arrival.rank, file_id, type), NULL))"
        )
        incoming_columns = (
            self.report.selectExpr("status", "arrival", "file_id", "inline(offered)")
            .groupBy("table_name", "name")
            .agg(
                *aliased_columns(
                    first=first_occurrence, has_text="any(non_numeric) IS TRUE"
                )
            )
            .filter("first IS NOT NULL")
        )
        return sorted(
            IncomingColumn((rank, file_id), table, name, data_type, has_text)
            for table, name, (
                rank,
                file_id,
                data_type,
            ), has_text in incoming_columns.collect()
        )

    def _loaded(self, table: str) -> DataFrame:
        """Return the loaded files, or their slices, that feed a table."""
        valid_files = self._checked.filter(
            f"{is_one_of('kind', self._kinds_of(table))} AND {BASE_STATUS_SQL} = 'loaded'"
        )
        row_count = self.total(
            "rows_loaded" if table == "measurements" else "record_rows", "loaded"
        )
        valid_files = valid_files.coalesce(
            1
            + max(row_count, self.total("files", "skipped", "failed"))
            // MIN_ROWS_PER_TASK
        )
        return self._with_outcomes(valid_files).filter("status = 'loaded'")

    def _first_order(self) -> str:
        """Return SQL for each file's starting sequence number: a bigint in arrival order, with gaps for its records."""
        first_id = min((row.first_id for row in self.counts), default=0)
        id_span = max((row.last_id for row in self.counts), default=0) - first_id + 1
        max_records = max((row.most_records for row in self.counts), default=0)
        return (
            f"(arrival.rank * {id_span}L + (file_id - ({first_id}L))) * {max_records}"
        )

    def _kinds_of(self, table: str) -> list[str]:
        return [
            k.name
            for k in self._kinds
            if k.table == table or (k.has_levels and table == "measurements")
        ]


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return with_expressions(
        df,
        **{
            name: cast_or_null(quoted(name), data_type)
            for name, data_type in types.items()
        },
    )
