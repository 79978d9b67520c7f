"""A directory of Parquet tables with atomic commits.

Any directory of ``<table>.parquet`` files is a warehouse. Existing files are immutable: a job writes
new directories, then a small commit file that lists each table's directories and the files in them
that updates have superseded. Readers use the latest commit, so partial writes from an interrupted
job are never visible. A single writer is assumed; a concurrent writer fails at commit time.
"""

import json
import time
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping
from copy import copy
from dataclasses import asdict, dataclass, field, fields, replace
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from halocline.functions.sql import is_one_of
from halocline.operators.columns import with_expressions, union_by_name
from halocline.runtime import (
    run_concurrently,
    create_unique_folder,
    create_local_dataframe,
)
from halocline.sources.storage import StoragePath

# Use RFC 4180 quoting, untrimmed text and microsecond UTC timestamps so that other tools read the same values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

COMMITS = "_commits"
FILE_URL = "_metadata.file_path"

# Updates rewrite whole files, so this limits the write amplification from a single changed key.
ROWS_PER_FILE = 2_000_000

# Append timestamp in microseconds. Stored alongside the table's columns and read only by streams.
_APPENDED_AT = "__appended_at"
_PLAIN_SUFFIX = ".parquet"


class MissingTableError(LookupError):
    """A required table does not exist in the warehouse."""


@dataclass(frozen=True)
class Replace:
    """Overwrite a table. ``key`` declares a unique key of the new rows; ``gzip`` enables gzip compression."""

    table: str
    rows: DataFrame
    key: list[str] = field(default_factory=list)
    format: str = "parquet"
    folders_by: str | None = None
    gzip: bool = False


@dataclass(frozen=True)
class Append:
    """Append rows to a table, creating it if needed and adding any new columns to its schema."""

    table: str
    rows: DataFrame
    folders_by: str | None = None


@dataclass(frozen=True)
class Rewrite:
    """Replace the contents of a table's ``stale`` files with ``rows``; see `halocline.plans.upsert`.

    ``key`` declares a unique key of these rows, which also applies to the table if it has no other files.
    """

    table: str
    rows: DataFrame
    stale: list[str]
    key: list[str] = field(default_factory=list)


Change = Replace | Append | Rewrite


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest: ``parts`` lists its data directories, and ``retired`` the URLs of files to exclude."""

    schema: dict
    parts: list[str]
    format: str = "parquet"
    key: list[str] = field(default_factory=list)
    folders_by: str | None = None
    retired: list[str] = field(default_factory=list)
    is_updated: bool = False
    appended_at: int = 0

    @classmethod
    def of(cls, entry: Mapping) -> "TableFiles":
        return cls(**{f.name: entry[f.name] for f in fields(cls) if f.name in entry})

    def retired_in(self, part: str) -> set[str]:
        return {path for path in self.retired if _is_under_path(path, part)}

    def without(self, parts: Collection[str]) -> "TableFiles":
        retired = set(self.retired).difference(*map(self.retired_in, parts))
        return replace(
            self,
            parts=[part for part in self.parts if part not in parts],
            retired=sorted(retired),
        )


class Warehouse:
    """An immutable snapshot of the tables under ``root`` at the latest commit. Committing returns a new snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.version = self._newest_version()
        state = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict = state.get("notes", {})
        self._plain_folder: str = state.get("plain_folder", str(self.root))
        self._committed = {
            name: TableFiles.of(entry)
            for name, entry in state.get("tables", {}).items()
        }
        self._plain: dict[str, TableFiles] = {}

    @classmethod
    def branch(
        cls, spark: SparkSession, source_dir: str, output_dir: str | None = None
    ) -> "Warehouse":
        """Open the warehouse at ``output_dir``, as a shallow clone of ``source_dir`` if it has no commits yet.

        Defaults to a new directory under the shared directory. Pass the same path for both to work in place.
        """
        target = cls(spark, output_dir or str(create_unique_folder(spark, "warehouse")))
        if target.version == 0:
            source = cls(spark, source_dir)
            target._plain_folder, target._committed = (
                source._plain_folder,
                source._committed,
            )
            target.notes = source.notes
        return target

    def tables(self) -> list[str]:
        parquet_names = StoragePath(self.spark, self._plain_folder).names(
            f"*{_PLAIN_SUFFIX}"
        )
        return sorted(
            {
                *self._committed,
                *(name.removesuffix(_PLAIN_SUFFIX) for name in parquet_names),
            }
        )

    def written_tables(self) -> list[str]:
        """List the tables written by jobs, excluding the warehouse's initial plain Parquet files."""
        return sorted(self._committed)

    def has(self, table: str) -> bool:
        is_known = table in self._committed or table in self._plain
        return is_known or StoragePath(self.spark, self._plain_path(table)).exists()

    def files(self, table: str) -> TableFiles:
        if table in self._committed:
            return self._committed[table]
        if not self.has(table):
            raise MissingTableError(f"There is no table {table} in {self.root}.")
        if table not in self._plain:
            path = self._plain_path(table)
            self._plain[table] = TableFiles(
                self.spark.read.parquet(path).schema.jsonValue(), [path]
            )
        return self._plain[table]

    def size(self, table: str) -> int:
        """Return a table's size on disk in bytes."""
        return sum(
            StoragePath(self.spark, part).size() for part in self.files(table).parts
        )

    def read(self, table: str, if_absent: str | None = None) -> DataFrame:
        """Read a table. If it is missing and ``if_absent`` provides a schema, return an empty DataFrame."""
        if if_absent and not self.has(table):
            return create_local_dataframe(self.spark, [], if_absent)
        return self.read_files(table, self.files(table).parts)

    def read_files(
        self, table: str, paths: list[str], with_stamps: bool = False
    ) -> DataFrame:
        """Read the given directories or files of a table. Spark prunes retired files when it plans the scan."""
        manifest = self.files(table)
        schema = StructType.fromJson(manifest.schema)
        if with_stamps:
            schema.add(_APPENDED_AT, "long")
        options = {
            "recursiveFileLookup": bool(manifest.folders_by),
            **_FORMAT_OPTIONS[manifest.format],
        }
        df = self.spark.read.load(paths, manifest.format, schema, **options)
        return (
            df.filter(f"NOT {is_one_of(FILE_URL, manifest.retired)}")
            if manifest.retired
            else df
        )

    def read_appended(self, table: str, after_micros: int) -> DataFrame:
        """Read rows appended after a previous `TableFiles.appended_at` value, excluding the table's first part."""
        df = self.read_files(table, self.files(table).parts[1:], with_stamps=True)
        return df.filter(f"{_APPENDED_AT} > {after_micros}").drop(_APPENDED_AT)

    def read_existing(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read ``tables`` into a dict keyed by name, skipping any that do not exist."""
        existing_tables = [table for table in tables if self.has(table)]
        return dict(
            zip(
                existing_tables,
                run_concurrently(self.spark, self.read, existing_tables),
            )
        )

    def stage(self, *changes: Change) -> dict[str, TableFiles]:
        """Write changes to distinct tables concurrently. They are not visible to readers until `publish`."""
        manifests = run_concurrently(self.spark, self.write, changes)
        return {change.table: manifest for change, manifest in zip(changes, manifests)}

    def including(self, staged: Mapping[str, TableFiles]) -> "Warehouse":
        """Return an uncommitted snapshot with the ``staged`` changes applied."""
        snapshot = copy(self)
        snapshot._committed = {**self._committed, **staged}
        return snapshot

    def publish(
        self, staged: Mapping[str, TableFiles], notes: Mapping | None = None
    ) -> "Warehouse":
        """Atomically commit staged tables together with the small JSON metadata in ``notes``."""
        snapshot = self.including(staged)
        snapshot.version, snapshot.notes = self.version + 1, {
            **self.notes,
            **(notes or {}),
        }
        state = {
            "version": snapshot.version,
            "plain_folder": snapshot._plain_folder,
            "tables": {
                name: asdict(manifest) for name, manifest in snapshot._committed.items()
            },
            "notes": snapshot.notes,
        }
        self._commit_file(snapshot.version).create_text(json.dumps(state))
        return snapshot

    def commit(self, *changes: Change, notes: Mapping | None = None) -> "Warehouse":
        return self.publish(self.stage(*changes), notes)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the committed data."""
        return self.commit(Replace(table, df)).read(table)

    def write(self, change: Change) -> TableFiles:
        """Write the data files for one change and return the table manifest to publish."""
        match change:
            case Replace(table, df, key, file_format, folders_by, gzip):
                part = self._write_part(table, df, file_format, folders_by, gzip)
                return TableFiles(
                    df.schema.jsonValue(), [part], file_format, key, folders_by
                )
            case Append(table, df, folders_by) if not self.has(table):
                return self.write(Replace(table, df, folders_by=folders_by))
            case Append(table, df, folders_by):
                manifest = self.files(table)
                appended_at = max(time.time_ns() // 1000, manifest.appended_at + 1)
                timestamped_df = with_expressions(
                    df, **{_APPENDED_AT: f"{appended_at}L"}
                )
                return self._with_part(
                    table,
                    replace(manifest, key=[], appended_at=appended_at),
                    timestamped_df,
                    folders_by,
                )
            case Rewrite(table, df, stale_paths, key):
                remaining = self._retire(table, stale_paths)
                return self._with_part(
                    table,
                    (
                        replace(remaining, key=key)
                        if key and not remaining.parts
                        else remaining
                    ),
                    df,
                )

    def new_path(self, name: str) -> str:
        """Return a unique path in the warehouse for the next version of a table or model."""
        return f"{self.root}/{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def superseded(self) -> list[str]:
        """List retired files and directories from old versions or interrupted runs, for a retention policy to delete."""
        table_dirs = [self.root / table for table in self._committed]
        version_dirs = {
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in table_dir.names("v*-*")
        }
        active_parts = {
            path for manifest in self._committed.values() for path in manifest.parts
        }
        retired_paths = {
            unquote(path)
            for manifest in self._committed.values()
            for path in manifest.retired
        }
        return sorted(
            version_dirs - active_parts | set(filter(self.owns, retired_paths))
        )

    def owns(self, part: str) -> bool:
        """Return whether a path is under this warehouse's root, rather than in a warehouse it branched from."""
        return part.startswith(f"{self.root}/")

    def _commit_file(self, version: int) -> StoragePath:
        return self.root / f"{COMMITS}/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest commit by exponential search, which relies on version numbers being contiguous."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._commit_file(n).exists(),
        )

    def _retire(self, table: str, stale_paths: list[str]) -> TableFiles:
        """Return the manifest with ``stale_paths`` retired, dropping directories left with no active files."""
        urls = [StoragePath(self.spark, path).url() for path in stale_paths]
        manifest = replace(
            self.files(table), retired=self.files(table).retired + urls, is_updated=True
        )
        affected_parts = [
            part
            for part in manifest.parts
            if any(_is_under_path(url, part) for url in urls)
        ]
        retired_paths = {urlsplit(path).path for path in manifest.retired}
        files_by_part = {
            part: self.read_files(table, [part]).inputFiles() for part in affected_parts
        }
        return manifest.without(
            [
                part
                for part in affected_parts
                if all(
                    urlsplit(path).path in retired_paths for path in files_by_part[part]
                )
            ]
        )

    def _with_part(
        self,
        table: str,
        manifest: TableFiles,
        df: DataFrame,
        folders_by: str | None = None,
    ) -> TableFiles:
        aligned_df = union_by_name([self.read_files(table, []).limit(0), df])
        part = self._write_part(table, aligned_df, manifest.format, folders_by)
        return replace(
            manifest,
            schema=aligned_df.drop(_APPENDED_AT).schema.jsonValue(),
            parts=[*manifest.parts, part],
        )

    def _write_part(
        self,
        table: str,
        df: DataFrame,
        file_format: str,
        folders_by: str | None,
        gzip: bool = False,
    ) -> str:
        path = self.new_path(table)
        if folders_by:
            writer = df.withColumn(
                f"of_{folders_by}", col(folders_by)
            ).write.partitionBy(f"of_{folders_by}")
        else:
            writer = df.write
        options = _FORMAT_OPTIONS[file_format] | (_GZIP_OPTIONS if gzip else {})
        writer.save(path, file_format, maxRecordsPerFile=ROWS_PER_FILE, **options)
        return path

    def _plain_path(self, table: str) -> str:
        return f"{self._plain_folder}/{table}{_PLAIN_SUFFIX}"


def _is_under_path(url: str, directory: str) -> bool:
    return f"{unquote(url)}/".startswith(f"{directory}/")
