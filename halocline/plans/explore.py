"""Warehouse exploration jobs: inventories, previews, report data and ad-hoc SQL."""

import logging
import re
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from halocline.functions.sql import literal_list, aliased_columns
from halocline.functions.text import repair_text
from halocline.functions.time import juld_to_timestamp
from halocline.operators.columns import (
    with_expressions,
    union_with_table_name,
    add_missing_columns,
    replace_nans_with_null,
)
from halocline.operators.numbering import get_top_rows
from halocline.plans import views
from halocline.runtime import (
    run_concurrently,
    get_shared_folder,
    create_local_dataframe,
)
from halocline.schema import (
    FLOAT_KEY,
    LEDGER,
    LEVEL_KEY,
    PROFILE_KEY,
    STORED_TABLES,
    TABLE_KEYS,
    STANDARD_COLUMNS,
)
from halocline.sources.warehouse import Replace, Warehouse

log = logging.getLogger(__name__)

REPORT = "warehouse_report"

PREVIEW_ROWS = 20
LISTING_ROWS = 50
REPORT_ROWS = 200

# Aliases for the stored tables in SQL queries.
TABLE_ALIASES = {
    "float_meta": "meta",
    "core_profiles": "profiles",
    "bgc_profiles": "sprof",
    "float_tech": "tech",
    "trajectories": "rtraj",
    LEDGER: "processedfiles",
}

# Previews are sorted by whichever of these columns the table has.
_PREVIEW_ORDER = [
    *LEVEL_KEY,
    "level_index",
    "history_index",
    "parameter",
    "row_id",
    "filename",
    "juld",
]

# Matches nodes in Spark's JSON query plan that run an external program or an arbitrary Java method.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)

_REPORT_SCHEMA = "table_name string, row_num int, table_rows bigint, row_json string"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Pre-aggregate each large table to one row per float before the join.
PROJECT_HOLDINGS_QUESTION = """
WITH profiles AS (
    SELECT platform_number, count(DISTINCT cycle_number) AS profile_count
    FROM core_profiles GROUP BY platform_number
), levels AS (
    SELECT platform_number, count(*) AS level_count, max(nanvl(pres, NULL)) AS deepest_pres
    FROM measurements GROUP BY platform_number
)
SELECT project_name,
       count(*) AS floats,
       coalesce(sum(profile_count), 0) AS profile_count,
       coalesce(sum(level_count), 0) AS level_count,
       max(deepest_pres) AS deepest_pres
FROM float_meta LEFT JOIN profiles USING (platform_number) LEFT JOIN levels USING (platform_number)
GROUP BY project_name
"""


def sql_over_tables(
    spark: SparkSession, data_dir: str, sql: str = PROJECT_HOLDINGS_QUESTION
) -> DataFrame:
    """Run a read-only SQL query against the stored tables and log the result's row and column counts.

    The default query returns float, profile and level counts and the maximum pressure per project.
    """
    get_shared_folder(spark)
    # Unlike a table, a checkpoint preserves row order and allows arbitrary column names.
    result = run_sql(Warehouse(spark, data_dir), sql).checkpoint()
    log.info(
        "The query returns %d rows and %d columns", result.count(), len(result.columns)
    )
    return result


def run_sql(warehouse: Warehouse, sql: str) -> DataFrame:
    """Register stored and derived tables as temp views and return a query's result. Other statements are rejected.

    Spark's grammar only allows queries inside parentheses, so wrapping the SQL makes the parser reject other
    statements before execution. Script transforms and reflection, which could let a query write, are detected
    in the analyzed plan. This does not replace access control: a query can read anything the session can.
    """
    for name, table in warehouse.read_existing(
        {*STORED_TABLES, *warehouse.written_tables()}
    ).items():
        for view in {name, TABLE_ALIASES.get(name, name)}:
            table.createOrReplaceTempView(view)
    try:
        result = warehouse.spark.sql(f"(\n{sql.strip().rstrip(';')}\n)")
    except ParseException as error:
        raise ValueError(
            "Only a single, well-formed, read-only query is allowed."
        ) from error
    if _EXTERNAL_CODE_PATTERN.search(result._jdf.queryExecution().analyzed().toJSON()):
        raise ValueError("A read-only query may not run scripts or call Java methods.")
    return result


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored table with its columns, data types and row count."""

    def describe_table(table: DataFrame) -> DataFrame:
        columns = ", ".join(
            literal_list([name, ordinal, data_type])
            for ordinal, (name, data_type) in enumerate(table.dtypes, 1)
        )
        return table.selectExpr("count(*) AS row_count").selectExpr(
            f"stack({len(table.columns)}, {columns}) AS (column_name, ordinal, data_type)",
            f"{len(table.columns)} AS column_count",
            "row_count",
        )

    tables = Warehouse(spark, data_dir).read_existing(STORED_TABLES)
    return union_with_table_name(
        {name: describe_table(table) for name, table in tables.items()}
    )


def warehouse_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_table: int = REPORT_ROWS,
) -> DataFrame:
    """Write and return the overview report data: sample rows from every stored table, serialized as JSON.

    Empty or unreadable tables are skipped, logged and recorded in the commit metadata.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    problems = {}

    def sample_table(name: str) -> list[tuple]:
        """Fetch sample rows with ``take``, which stops once it has enough; ``limit`` would open every input split."""
        try:
            table = replace_nans_with_null(warehouse.read(name))
            row_count = table.count()
            sample_rows = table.select(to_json(struct("*"), _JSON_OPTIONS)).take(
                rows_per_table
            )
        except (PySparkException, Py4JJavaError) as error:
            problems[name] = f"unreadable: {str(error).splitlines()[0]}"
            return []
        if not row_count:
            problems[name] = "empty"
        return [
            (name, row_num, row_count, row_json)
            for row_num, (row_json,) in enumerate(sample_rows, 1)
        ]

    samples = run_concurrently(
        spark,
        sample_table,
        [name for name in warehouse.tables() if name in STORED_TABLES],
    )
    for name, problem in problems.items():
        log.warning("Table %s is %s", name, problem)
    report = create_local_dataframe(spark, chain.from_iterable(samples), _REPORT_SCHEMA)
    return warehouse.commit(
        Replace(REPORT, report), notes={"report_problems": problems}
    ).read(REPORT)


def table_preview(
    spark: SparkSession,
    data_dir: str,
    table: str = "measurements",
    limit: int | str = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first rows of any table in key order."""
    return preview(Warehouse(spark, data_dir), table, limit)


def measurement_listing(
    spark: SparkSession, data_dir: str, limit: int | str = LISTING_ROWS
) -> DataFrame:
    """List pressure, temperature, salinity and the temperature QC flag for the first levels in key order."""
    rows = add_missing_columns(
        table_preview(spark, data_dir, "measurements", limit),
        STANDARD_COLUMNS["measurements"],
    )
    return rows.select("row_num", *LEVEL_KEY, "pres", "temp", "psal", "temp_qc")


def numbered_profiles(
    spark: SparkSession, data_dir: str, limit: int | str = "all"
) -> DataFrame:
    """Return the profile table in key order with sequential row numbers, including superseded versions."""
    rows = add_missing_columns(
        preview(Warehouse(spark, data_dir), "core_profiles", limit),
        STANDARD_COLUMNS["core_profiles"],
    )
    return rows.select(
        "row_num",
        "row_id",
        *PROFILE_KEY,
        "direction",
        "juld",
        "latitude",
        "longitude",
        "date_update",
    )


def preview(
    warehouse: Warehouse, table: str, limit: int | str = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows (or "all") of a stored or derived table in key order, numbered in ``row_num``."""
    if limit != "all" and not (str(limit).isdecimal() and int(limit) > 0):
        raise ValueError(
            f"The limit must be a positive whole number or 'all', not {limit!r}."
        )
    rows = replace_nans_with_null(warehouse.read(table))
    sort_columns = [
        name for name in _PREVIEW_ORDER if name in rows.columns
    ] or rows.columns[:1]
    return get_top_rows(
        rows, sort_columns, None if limit == "all" else int(limit)
    ).selectExpr("row_num", "* EXCEPT (row_num)")


def recent_files(
    spark: SparkSession, data_dir: str, limit: int = LISTING_ROWS
) -> DataFrame:
    """List the most recently loaded files. Null timestamps sort first so they are easy to spot."""
    latest_files = get_top_rows(
        with_expressions(
            Warehouse(spark, data_dir).read(LEDGER), age="-unix_micros(processed_at)"
        ),
        ["age", "filename"],
        limit,
    )
    return latest_files.select("row_num", "filename", "processed_at")


def float_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every float found in any table, with its metadata, per-table counts and profile time range.

    The tables are unioned and grouped once instead of joined, so a skewed float is aggregated before the shuffle.
    """
    warehouse = Warehouse(spark, data_dir)
    table_by_count_column = {
        "profile_count": "core_profiles",
        "bgc_count": "bgc_profiles",
        "tech_count": "float_tech",
        "level_count": "measurements",
        "trajectory_count": "trajectories",
    }

    def aggregate_by_float(name: str, table: DataFrame) -> DataFrame:
        if name == "core_profiles":
            rows = with_expressions(
                views.read_latest(warehouse), time=juld_to_timestamp()
            )
        else:
            rows_to_count = (
                table.select(PROFILE_KEY).distinct()
                if TABLE_KEYS[name] == PROFILE_KEY
                else table
            )
            rows = with_expressions(rows_to_count, time="timestamp_micros(NULL)")
        return rows.groupBy(FLOAT_KEY).agg(
            *aliased_columns(
                row_count="count(*)", first_time="min(time)", last_time="max(time)"
            )
        )

    tables = warehouse.read_existing(table_by_count_column.values())
    count_exprs = {
        column: f"max(if(table_name = '{name}', row_count, 0))"
        for column, name in table_by_count_column.items()
    }
    float_stats = (
        union_with_table_name(
            {name: aggregate_by_float(name, table) for name, table in tables.items()}
        )
        .filter("platform_number IS NOT NULL")
        .groupBy(FLOAT_KEY)
        .agg(
            *aliased_columns(
                **count_exprs, first_time="min(first_time)", last_time="max(last_time)"
            )
        )
    )
    floats = with_expressions(
        views.values(warehouse, "float_meta").select(
            *FLOAT_KEY, "project_name", "pi_name"
        ),
        listed="true",
    )
    return float_stats.join(floats, FLOAT_KEY, "full").selectExpr(
        "platform_number",
        "listed IS TRUE AS has_meta",
        *(f"{repair_text(name)} AS {name}" for name in ("project_name", "pi_name")),
        *(f"coalesce({column}, 0) AS {column}" for column in count_exprs),
        "first_time",
        "last_time",
    )
