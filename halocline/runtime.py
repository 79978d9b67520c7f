"""Spark session setup and execution utilities shared by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halocline.sources.storage import StoragePath

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by map cell or depth band: hundreds of groups, too few to justify sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM does not JIT-compile larger methods, which files with many variables would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs use neither of these features, and each adds seconds of overhead per application.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12
MAX_BROADCAST_ROWS = 500_000
MIN_SPLIT_BYTES = 4 << 20

# Writes a DataFrame once and reads it back: either `materialize` or the function yielded by `scratch`.
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("halocline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="halocline-")
        )
    return configured_dir or context.getCheckpointDir()


def create_unique_folder(spark: SparkSession, label: str) -> StoragePath:
    """Create a uniquely named folder inside the shared folder."""
    folder = StoragePath(
        spark, f"{get_shared_folder(spark)}/halocline-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a table in the shared folder, to be deleted when the application exits.

    Unlike a cache, the table survives executor loss. It also gives the planner accurate size
    statistics, so a later join broadcasts it only if it really is small.
    """
    folder = create_unique_folder(frame.sparkSession, "scratch")
    folder.remove_on_exit()
    return _materialize_to_parquet(frame.sparkSession, folder, frame)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `Materializer` whose tables are deleted when the block exits. Intended for long-running jobs."""
    folder = create_unique_folder(spark, "scratch")
    try:
        yield partial(_materialize_to_parquet, spark, folder)
    finally:
        folder.remove()


def _materialize_to_parquet(
    spark: SparkSession, folder: StoragePath, frame: DataFrame
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a compute-bound stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(
    frame: DataFrame, key: Sequence[str], bytes_per_core: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Repartition a scan by ``key`` across all cores if it is too small for Spark to split. Large scans are not shuffled."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *key)
        if _estimate_size_bytes(frame) < cores * bytes_per_core
        else frame
    )


def will_broadcast(frame: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``frame`` is within the session's broadcast join threshold."""
    return (
        _estimate_size_bytes(frame)
        <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(frame: DataFrame) -> int:
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable_count(row_count: int) -> bool:
    """Return whether a narrow DataFrame with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(frame: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit; otherwise leave it to be shuffled."""
    return frame.hint("broadcast") if is_broadcastable_count(row_count) else frame


def prepare_filter_keys(keys: DataFrame, row_count: int) -> DataFrame:
    """Prepare short keys as the right side of a semi or anti join: broadcast them if few, otherwise deduplicate them."""
    return (
        keys.hint("broadcast") if is_broadcastable_count(row_count) else keys.distinct()
    )


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that small tables do not queue behind large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def together(spark: SparkSession, *actions: Callable) -> list:
    """Run the given Spark actions concurrently and return their results in order."""
    return run_concurrently(spark, lambda action: action(), actions)


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows needed to build a schema or plan, raising rather than truncating if they exceed ``limit``."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
