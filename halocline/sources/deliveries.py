"""Read delivered files from drop folders or an inbox table.

For both sources, a delivery is a row with ``file_id`` (arrival order), the `FILE_IDENTITY_KEY` columns, ``size``
and ``kind``, which is null for non-data files. `with_content` populates the `CONTENT_COLUMNS`: either inline
``content`` or, for a file too large to inline, a ``location`` and its ``sha256``. For an unreadable file,
these are all null and ``outage`` holds the error.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import literal, literal_list
from halocline.operators.columns import (
    with_expressions,
    union_by_name,
    add_missing_columns,
)
from halocline.operators.numbering import add_row_numbers
from halocline.runtime import (
    Materializer,
    materialize,
    get_parallelism,
    repartition_if_small,
)
from halocline.schema import FILE_KINDS, WAITING, FileKind
from halocline.sources.drop_folders import (
    checksum_files,
    fetch_content,
    list_files,
    write_verified_files,
)
from halocline.sources.netcdf import Projection, decode
from halocline.sources.warehouse import Warehouse

INBOX = "inbox_files"
LAST_FILE_ID = "last_file_id"
DATA_FILE_SUFFIX = ".nc"
FOLDERS = [kind.folder for kind in FILE_KINDS]

# Larger files are stored externally instead of inline, and decoded in slices of about this size.
MAX_CELL_BYTES = 4 << 20
SLICES_PER_TASK = 8

# Keys for matching a delivery to one seen by an earlier load. Drop folders use the file size as the digest.
PATH_KEY = ["folder", "filename"]
FILE_IDENTITY_KEY = [*PATH_KEY, "modified_at", "digest"]
CONTENT_COLUMNS = {"content": "binary", "location": "string", "sha256": "string"}
DELIVERY_COLUMNS = ["file_id", *FILE_IDENTITY_KEY, "size", "kind", *CONTENT_COLUMNS]


def read_deliveries(warehouse: Warehouse, drop_dir: str | None = None) -> DataFrame:
    """Read deliveries from the drop folders under ``drop_dir`` if given, otherwise from the inbox table."""
    if drop_dir:
        return assign_file_ids(
            materialize(list_drop_folders(warehouse.spark, drop_dir)), warehouse
        )
    return from_table(warehouse.read(INBOX))


def from_table(inbox: DataFrame) -> DataFrame:
    """Build deliveries from a table with ``file_id``, ``folder``, ``filename``, ``modified_at`` and ``content``.

    The upstream writer may add an ``outage`` column with the error for any file it failed to fetch.
    """
    enriched_df = with_expressions(
        add_missing_columns(inbox, {"outage": "string"}),
        size="bigint(length(content))",
        digest="xxhash64(content)",
        outage="coalesce(outage, if(content IS NULL, 'the table holds no content for this file', NULL))",
    )
    return add_missing_columns(_with_kind(enriched_df), CONTENT_COLUMNS).select(
        *DELIVERY_COLUMNS, "outage"
    )


def from_listing(listing: DataFrame) -> DataFrame:
    """Build deliveries from ``directory``, ``filename``, ``modified_at`` and ``size``, without opening any files."""
    return _with_kind(
        with_expressions(
            listing, folder="split_part(directory, '/', -1)", digest="size"
        )
    )


def list_drop_folders(spark: SparkSession, drop_dir: str) -> DataFrame:
    """List the deliveries in each kind's folder under ``drop_dir``, without assigning ``file_id``."""
    return from_listing(list_files(spark, drop_dir, FOLDERS))


def assign_file_ids(
    listing: DataFrame, warehouse: Warehouse, materializer: Materializer = materialize
) -> DataFrame:
    """Assign IDs by modification time and then name, continuing from the last ID. Waiting files keep their IDs."""
    existing_dfs = []
    if warehouse.has(WAITING):
        waiting_df = warehouse.read(WAITING).select(*PATH_KEY, "file_id")
        existing_dfs = [listing.join(waiting_df, PATH_KEY)]
        listing = listing.join(waiting_df, PATH_KEY, "left_anti")
    numbered_df = add_row_numbers(
        listing, ["modified_at", "filename", "folder"], "file_id"
    )
    return materializer(
        union_by_name(
            [
                *existing_dfs,
                with_expressions(
                    numbered_df,
                    file_id=f"file_id + {warehouse.notes.get(LAST_FILE_ID, 0)}",
                ),
            ]
        )
    )


def with_content(
    deliveries: DataFrame, read_condition: str = "true", copy_to: str | None = None
) -> DataFrame:
    """Populate `CONTENT_COLUMNS` or ``outage`` for rows matching ``read_condition``, and set them to null elsewhere.

    Call this after all joins. If ``copy_to`` is set, large drop folder files are copied there so they cannot change.
    """
    if "content" in deliveries.columns:
        aligned_df = add_missing_columns(
            deliveries, CONTENT_COLUMNS | {"outage": "string"}
        )
        return with_expressions(
            aligned_df,
            **{
                name: f"if({read_condition}, {name}, NULL)"
                for name in [*CONTENT_COLUMNS, "outage"]
            },
        )
    masked_df = with_expressions(
        _repartition_listing(deliveries),
        directory=f"if({read_condition}, directory, NULL)",
    )
    return fetch_content(masked_df, MAX_CELL_BYTES, copy_to).drop("directory")


def with_checksums(deliveries: DataFrame) -> DataFrame:
    """Compute ``sha256`` from the current content of delivered or retained files."""
    if "content" not in deliveries.columns:
        return checksum_files(
            with_expressions(
                _repartition_listing(deliveries),
                location="concat(directory, '/', filename)",
            )
        )
    inline_df = with_expressions(
        deliveries.filter("location IS NULL"), sha256="sha2(content, 256)"
    ).drop("content")
    return union_by_name(
        [
            inline_df,
            checksum_files(
                _repartition_listing(
                    deliveries.filter("location IS NOT NULL").drop("content", "sha256")
                )
            ),
        ]
    )


def export_retained_files(retained_files: DataFrame, target: str) -> DataFrame:
    """Export retained files with `write_verified_files`. Large files are repartitioned; inline content is not shuffled."""
    timestamped_df = with_expressions(
        retained_files, modified_micros="unix_micros(modified_at)"
    )
    large_df = _repartition_listing(
        with_expressions(
            timestamped_df.filter("location IS NOT NULL"), content="binary(NULL)"
        )
    )
    return write_verified_files(
        union_by_name([timestamped_df.filter("location IS NULL"), large_df]), target
    )


def read_and_decode(
    deliveries: DataFrame,
    read_condition: str,
    decode_condition: str,
    copy_to: str,
    materializer: Materializer,
) -> DataFrame:
    """Read deliveries matching ``read_condition`` once, and decode those matching ``decode_condition``.

    Large files are decoded in slices. A file's first slice retains its `CONTENT_COLUMNS`, so they match exactly
    what was decoded. Slices of externally stored files are distributed across the cluster.
    """

    def prepare_for_decoding(files: DataFrame) -> DataFrame:
        fetched_df = with_content(files, read_condition, copy_to)
        return with_expressions(
            fetched_df,
            slices=f"if({decode_condition} AND outage IS NULL, {_slice_count_expr()}, 0)",
            slice="int(NULL)",
        )

    if "content" in deliveries.columns:
        deliveries = add_missing_columns(deliveries, CONTENT_COLUMNS)
        is_large = "location IS NOT NULL"
    else:
        is_large = f"({read_condition} AND size > {MAX_CELL_BYTES}) IS TRUE"
    if deliveries.filter(is_large).isEmpty():
        return decode(prepare_for_decoding(deliveries))

    large_df = materializer(prepare_for_decoding(deliveries.filter(is_large)))
    (slice_count,) = large_df.selectExpr("sum(slices)").first()
    num_partitions = max(
        get_parallelism(deliveries.sparkSession), slice_count // SLICES_PER_TASK
    )
    return decode(
        union_by_name(
            [
                prepare_for_decoding(deliveries.filter(f"NOT ({is_large})")),
                _distribute_slices(large_df, num_partitions),
            ]
        )
    )


def filter_by_kind(deliveries: DataFrame, kinds: Collection[FileKind]) -> DataFrame:
    """Return the data files of the given kinds. The folder predicate is pushed down to the scan."""
    return deliveries.filter(
        f"folder IN ({literal_list(kind.folder for kind in kinds)}) AND kind IS NOT NULL"
    )


def decode_kinds(
    deliveries: DataFrame,
    kinds: Collection[FileKind],
    projection: Projection,
    in_slices: bool = False,
) -> DataFrame:
    """Decode the data files of the given kinds across all cores, reporting read failures in ``error``.

    Returns one row per file by default. With ``in_slices``, large files produce one row per ``slice`` out of
    ``slices``, and slices of drop folder files are distributed across the cluster.
    See `halocline.sources.netcdf.decode`.
    """

    def prepare_for_decoding(files: DataFrame) -> DataFrame:
        slices_expr = (
            f"if(outage IS NULL, {_slice_count_expr()}, 1)" if in_slices else "1"
        )
        return with_expressions(
            with_content(files), slices=slices_expr, slice="int(NULL)"
        )

    selected_df = repartition_files(filter_by_kind(deliveries, kinds))
    is_large = f"(size > {MAX_CELL_BYTES})"
    if in_slices and "content" not in selected_df.columns:
        large_df = _distribute_slices(
            prepare_for_decoding(selected_df.filter(is_large)),
            get_parallelism(selected_df.sparkSession),
        )
        prepared_df = union_by_name(
            [
                prepare_for_decoding(selected_df.filter(f"{is_large} IS NOT TRUE")),
                large_df,
            ]
        )
    else:
        prepared_df = prepare_for_decoding(selected_df)
    temp_columns = ["content", "location", "outage"]
    decoded_df = decode(
        prepared_df.select(
            "file_id", "filename", "kind", "slices", "slice", *temp_columns
        ),
        projection,
        keep_content=False,
    )
    return with_expressions(decoded_df, error="coalesce(error, outage)").drop(
        *temp_columns, "starts"
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a small batch across all cores, since decoding costs far more than shuffling."""
    return repartition_if_small(files, ["file_id"], bytes_per_core=32 << 20)


def _repartition_listing(files: DataFrame) -> DataFrame:
    """Repartition a listing by path. Listings are small regardless of file sizes, so Spark would not split them."""
    return files.repartition(get_parallelism(files.sparkSession), *PATH_KEY)


def _distribute_slices(files: DataFrame, num_partitions: int) -> DataFrame:
    """Explode externally stored files into one row per slice and repartition, spreading large files across tasks."""
    return with_expressions(
        files, slice="explode(sequence(0, greatest(slices - 1, 0)))"
    ).repartition(num_partitions, "file_id", "slice")


def _slice_count_expr() -> str:
    return f"int(greatest(ceil(size / {MAX_CELL_BYTES}), 1))"


def _with_kind(files: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {literal(kind.folder)} THEN {literal(kind.name)}" for kind in FILE_KINDS
    )
    kind_expr = f"if(endswith(filename, '{DATA_FILE_SUFFIX}'), CASE folder {when_clauses} END, NULL)"
    return with_expressions(files, kind=kind_expr)
