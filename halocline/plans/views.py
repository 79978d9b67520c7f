"""Views over the stored tables, shared by the analyses."""

from pyspark.sql import DataFrame

from halocline.functions.geo import is_valid_position
from halocline.functions.time import is_valid_juld
from halocline.operators.columns import add_missing_columns, replace_nans_with_null
from halocline.operators.versions import get_latest_versions
from halocline.schema import STANDARD_COLUMNS, get_key_schema
from halocline.sources.warehouse import Warehouse

HAS_TIME_AND_POSITION = f"{is_valid_juld()} AND {is_valid_position()}"


def values(
    warehouse: Warehouse,
    table: str,
    where: str | None = None,
    optional: bool = False,
    **also: str,
) -> DataFrame:
    """Read a table, replacing NaN with null and adding any missing standard columns.

    ``also`` maps additional expected columns to their types. ``where`` is applied before NaN
    replacement so that it can be pushed down to the scan. An ``optional`` table is read as empty
    if it does not exist.
    """
    stored_df = warehouse.read(
        table, if_absent=get_key_schema(table) if optional else None
    )
    df = add_missing_columns(stored_df, STANDARD_COLUMNS.get(table, {}) | also)
    return replace_nans_with_null(df.filter(where) if where else df)


def read_latest(warehouse: Warehouse, table: str = "core_profiles") -> DataFrame:
    """Read the latest version of each float cycle."""
    return get_latest_versions(values(warehouse, table))


def read_located_profiles(
    warehouse: Warehouse, table: str = "core_profiles"
) -> DataFrame:
    """Read the latest profiles that have a valid time and position, without falling back to older versions."""
    return read_latest(warehouse, table).filter(HAS_TIME_AND_POSITION)


def read_requests(warehouse: Warehouse, *fields: str) -> DataFrame:
    """Read distinct user requests with the given form fields."""
    return warehouse.read("user_requests").select("request_id", *fields).distinct()
