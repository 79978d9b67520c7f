"""List, read and restore drop folder files on executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, read files before a
join can filter them out, and fail the whole job if one cannot be opened. This module lists every file,
fetches content only for the rows that need it, and reports read errors in a separate column, never as content.
"""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from itertools import batched
from stat import S_ISLNK, S_ISREG
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from halocline.functions.sql import is_one_of, literal, literal_list
from halocline.runtime import get_parallelism
from halocline.sources.storage import StoragePath

LISTING_SCHEMA = "directory string, filename string, modified_at timestamp, size bigint"

# A Parquet inventory table next to the drop folders, used instead of listing them. It has the columns that
# object stores publish: ``key`` (folder/name), ``last_modified_date`` and ``size``.
INVENTORY = "_inventory"

# Files are staged in this subfolder of the target until they have been read back and verified.
STAGING_DIR = "_drafts"

_FLUSH_BYTES = 32 << 20
_PAGE_ROWS = 10_000
_STREAM_BYTES = 8 << 20
_READ_AHEAD_BYTES = 64 << 10


class FileChangedError(OSError):
    """Raised when a file changes between being listed and being fully read."""


class FileSystemCache(dict):
    """Per-task file access by Hadoop-style URI, caching one filesystem connection per directory."""

    def __missing__(self, directory: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = directory.partition(":")
        uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
        self[directory] = (
            (fs.LocalFileSystem(), rest)
            if scheme == "file"
            else fs.FileSystem.from_uri(uri)
        )
        return self[directory]

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        directory, _, name = location.rpartition("/")
        filesystem, folder = self[directory]
        return filesystem, f"{folder}/{name}"

    def open(self, location: str) -> pa.NativeFile:
        filesystem, path = self.resolve(location)
        return filesystem.open_input_file(path)

    def stream(self, location: str) -> Iterator[bytes]:
        return _read_chunks(*self.resolve(location))

    def describe(self, location: str) -> dict:
        """Return a file's ``modified_at`` and ``size``, or an empty dict if there is no such file."""
        filesystem, path = self.resolve(location)
        info = filesystem.get_file_info(path)
        return (
            {"modified_at": info.mtime_ns // 1000, "size": info.size}
            if info.is_file
            else {}
        )


class ByteRangeReader:
    """A file wrapper that supports ``bytes``-style slicing, using range reads with a small read-ahead buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._held = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if not self._start <= start <= stop <= self._start + len(self._held):
            self._start, self._held = start, self._file.read_at(
                stop - start + _READ_AHEAD_BYTES, start
            )
        return self._held[start - self._start : stop - self._start]


def list_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """List the files in ``folders`` under ``root``, non-recursively. Missing folders are treated as empty.

    Uses the `INVENTORY` table if ``root`` has one. Otherwise, for mounted folders, names are read in pages and
    repartitioned across the cluster to fetch modification times and sizes, which takes a stat call per file.
    """
    inventory = StoragePath(spark, root) / INVENTORY
    if inventory.exists():
        listing = resolve_file_keys(
            spark.read.parquet(f"{inventory}/*.parquet"), root, folders
        )
        return listing.selectExpr(
            "directory",
            "filename",
            "last_modified_date AS modified_at",
            "bigint(size) AS size",
        )
    directories_expr = f"array({literal_list(str(StoragePath(spark, root) / folder) for folder in folders)})"
    directories_df = spark.range(len(folders), numPartitions=len(folders)).selectExpr(
        f"{directories_expr}[id] AS directory"
    )
    if not str(inventory).startswith("file:"):
        return _flat_map_paginated(directories_df, files_in_store, LISTING_SCHEMA)
    entries_df = _flat_map_paginated(
        directories_df, entries_of, "directory string, name binary"
    )
    return _flat_map_paginated(
        entries_df.repartition(get_parallelism(spark), "name"),
        _stat_mounted_file,
        LISTING_SCHEMA,
    )


def resolve_file_keys(
    records: DataFrame, root: str, folders: Sequence[str]
) -> DataFrame:
    """Resolve ``key`` into ``directory`` and ``filename``, keeping only files directly in one of ``folders``."""
    matching_df = records.where(
        f"key RLIKE '^[^/]+/[^/]+$' AND {is_one_of("split_part(key, '/', 1)", folders)}"
    )
    directory = f"concat({literal(str(StoragePath(records.sparkSession, root)))}, '/', split_part(key, '/', 1))"
    return matching_df.selectExpr(
        "*", f"{directory} AS directory", "split_part(key, '/', 2) AS filename"
    ).drop("key")


def files_in_store(directory: str) -> Iterator[tuple[str, str, int, int]]:
    """Yield listing rows for a directory in a store whose listings include modification times and sizes."""
    filesystem, path = FileSystemCache()[directory]
    file_infos = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    yield from (
        (directory, info.base_name, info.mtime_ns // 1000, info.size)
        for info in file_infos
        if info.is_file
    )


def entries_of(directory: str) -> Iterator[tuple[str, bytes]]:
    """Yield ``(directory, name)`` for each entry in a mounted directory. Names are bytes, as they may not be UTF-8."""
    if os.path.isdir(path := _mounted_path(directory)):
        yield from ((directory, entry.name) for entry in os.scandir(path))


def stat_files(files: DataFrame) -> DataFrame:
    """Add the current ``modified_at`` and ``size`` for each ``directory`` and ``filename``, or nulls if unavailable."""

    def stat_file(fs_cache: FileSystemCache, directory: str, filename: str) -> dict:
        return fs_cache.describe(f"{directory}/{filename}")

    return _map_files(
        files,
        ["directory", "filename"],
        stat_file,
        "modified_at timestamp, size bigint",
    ).drop("outage")


def fetch_content(
    listing: DataFrame, max_bytes: int, copy_to: str | None = None
) -> DataFrame:
    """Read each listed file once. No file is opened for rows where ``directory`` is null.

    Files of up to ``max_bytes`` are inlined in ``content``. For larger files, ``location`` points to a verified
    copy in ``copy_to`` (with its ``sha256``), or to the original if ``copy_to`` is not set. If a file is
    unreadable or changes during the read, only ``outage`` is set, to the error message.
    """

    def fetch_file(
        fs_cache: FileSystemCache,
        directory: str | None,
        filename: str,
        size: int | None,
    ) -> dict:
        if directory is None:
            return {}
        source = f"{directory}/{filename}"
        if (size or 0) <= max_bytes:
            return {"content": b"".join(_read_stable_file(fs_cache, source, size))}
        fs_cache.open(source).close()
        return (
            _copy_and_verify(
                fs_cache, _read_stable_file(fs_cache, source, size), copy_to
            )
            if copy_to
            else {"location": source}
        )

    result_ddl = "content binary, location string, sha256 string"
    return _map_files(
        listing, ["directory", "filename", "size"], fetch_file, result_ddl
    )


def checksum_files(files: DataFrame) -> DataFrame:
    """Add the current ``sha256`` of the file at each ``location``, or null if the location is null or unreadable."""

    def compute_checksum(fs_cache: FileSystemCache, location: str | None) -> dict:
        return {"sha256": location and _sha256(fs_cache.stream(location))}

    return _map_files(files, ["location"], compute_checksum, "sha256 string").drop(
        "outage"
    )


def write_verified_files(files: DataFrame, target: str) -> DataFrame:
    """Write each file from its ``content`` or ``location`` to its ``path`` under ``target``.

    A file is moved into place only if its checksum matches ``sha256``. On mounted filesystems, its modification
    time is set to ``modified_micros``. ``outcome`` is 'restored', 'occupied' or 'damaged'; on an I/O error,
    ``outage`` is set instead.
    """

    def write_file(
        fs_cache: FileSystemCache,
        path: str,
        content: bytes | None,
        location: str | None,
        sha256: str,
        modified_micros: int | None,
    ) -> dict:
        filesystem, root = fs_cache[target]
        path = f"{root}/{path}"
        is_mounted = isinstance(filesystem, fs.LocalFileSystem)
        target_info = filesystem.get_file_info(path)
        if (
            target_info.type != fs.FileType.NotFound
            or is_mounted
            and os.path.islink(path)
        ):
            return {
                "outcome": (
                    "restored"
                    if target_info.is_file
                    and _sha256(_read_chunks(filesystem, path)) == sha256
                    else "occupied"
                )
            }
        if location:
            fs_cache.open(location).close()
        staged_file = _copy_and_verify(
            fs_cache,
            fs_cache.stream(location) if location else iter([content]),
            f"{target}/{STAGING_DIR}",
        )
        _, staging_path = fs_cache.resolve(staged_file["location"])
        if staged_file["sha256"] != sha256:
            filesystem.delete_file(staging_path)
            return {"outcome": "damaged"}
        if is_mounted and modified_micros is not None:
            os.utime(staging_path, ns=(modified_micros * 1000,) * 2)
        filesystem.create_dir(path.rpartition("/")[0])
        filesystem.move(staging_path, path)
        return {"outcome": "restored"}

    return _map_files(
        files,
        ["path", "content", "location", "sha256", "modified_micros"],
        write_file,
        "outcome string",
    )


def _mounted_path(directory: str) -> bytes:
    return os.fsencode(directory.removeprefix("file:"))


def _stat_mounted_file(
    directory: str, name: bytes
) -> Iterator[tuple[str, str, int, int]]:
    """Yield an entry's listing row, skipping non-files and deleted entries. Broken symlinks count as unreadable files."""
    path = os.path.join(_mounted_path(directory), name)
    with suppress(FileNotFoundError):
        file_stat = os.lstat(path)
        if S_ISLNK(file_stat.st_mode):
            with suppress(OSError):
                file_stat = os.stat(path)
        if S_ISREG(file_stat.st_mode) or S_ISLNK(file_stat.st_mode):
            yield directory, name.decode(
                errors="replace"
            ), file_stat.st_mtime_ns // 1000, file_stat.st_size


def _flat_map_paginated(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``, emitting the results in batches of up to `_PAGE_ROWS` rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for input_row in batch.to_pylist()
            for row in func(**input_row)
        )
        for page in batched(rows, _PAGE_ROWS):
            yield pa.record_batch([*map(list, zip(*page))], schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _map_files(
    files: DataFrame,
    input_columns: list[str],
    func: Callable[..., dict],
    result_ddl: str,
) -> DataFrame:
    """Append the columns that ``func`` returns for each row, recording any `OSError` in ``outage``.

    Any input ``content`` column is dropped from the output.
    """
    result_schema = StructType.fromDDL(f"{result_ddl}, outage string")
    passthrough_schema = files.drop("content").schema
    arrow_type = to_arrow_type(result_schema)
    passthrough_columns = passthrough_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            rows, pending_bytes = [], 0
            for processed_count, input_row in enumerate(
                batch.select(input_columns).to_pylist(), start=1
            ):
                try:
                    rows.append(func(fs_cache, **input_row))
                except OSError as error:
                    rows.append({"outage": f"{type(error).__name__}: {error}"})
                pending_bytes += len(rows[-1].get("content", b""))
                if pending_bytes >= _FLUSH_BYTES or processed_count == batch.num_rows:
                    passthrough_batch = batch.select(passthrough_columns).slice(
                        processed_count - len(rows), len(rows)
                    )
                    columns = (
                        passthrough_batch.columns + pa.array(rows, arrow_type).flatten()
                    )
                    yield pa.RecordBatch.from_arrays(
                        columns, passthrough_columns + arrow_type.names
                    )
                    rows, pending_bytes = [], 0

    return files.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + result_schema.fields)
    )


def _read_chunks(filesystem: fs.FileSystem, path: str) -> Iterator[bytes]:
    with filesystem.open_input_file(path) as file:
        while chunk := file.read(min(_STREAM_BYTES, file.size() + 1)):
            yield chunk


def _read_stable_file(
    fs_cache: FileSystemCache, location: str, expected_size: int | None
) -> Iterator[bytes]:
    """Yield a file's chunks, then raise `FileChangedError` if it was still being written or has been replaced."""
    initial_stat = fs_cache.describe(location)
    bytes_read = 0
    for chunk in fs_cache.stream(location):
        bytes_read += len(chunk)
        yield chunk
    if bytes_read != expected_size or fs_cache.describe(location) != initial_stat:
        raise FileChangedError(
            f"{location} was listed with {expected_size} bytes and has changed; {bytes_read} were read"
        )


def _copy_and_verify(
    fs_cache: FileSystemCache, chunks: Iterator[bytes], folder: str
) -> dict:
    """Write ``chunks`` to a file whose name is unique to this task attempt, then read it back to verify its checksum."""
    location = f"{folder}/{uuid.uuid4().hex}"
    filesystem, path = fs_cache.resolve(location)
    filesystem.create_dir(fs_cache[folder][1])
    with filesystem.open_output_stream(path, compression=None) as output_stream:
        sha256 = _sha256(chunks, also=output_stream.write)
    if _sha256(fs_cache.stream(location)) != sha256:
        raise OSError(f"the copy at {location} differs from what was read")
    return {"location": location, "sha256": sha256}


def _sha256(chunks: Iterator[bytes], also: Callable[[bytes], object] = len) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
        also(chunk)
    return digest.hexdigest()
