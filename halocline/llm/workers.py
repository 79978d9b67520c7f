"""Helpers for applying Python functions to Arrow batches of text, with state cached per worker."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Longer words rarely repeat. Together, these limits cap a cache at about 200 MB.
MAX_CACHE_KEY_LENGTH = 32
MAX_CACHE_ENTRIES = 1_000_000

# Results can be larger than the input texts, so return them in small batches.
RESULT_BATCH_SIZE = 256

_RELEASES: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def apply_elementwise(expression: str, function: Callable, result_type: str) -> Column:
    """Apply ``function`` to every value of ``expression``, converting only one value to a Python object at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        for batch in batches:
            for start in range(0, len(batch), RESULT_BATCH_SIZE):
                yield pa.array(
                    [
                        function(value.as_py())
                        for value in batch.slice(start, RESULT_BATCH_SIZE)
                    ],
                    arrow_type,
                )
            del batch
        release_freed_memory()

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(process_batches, spark_type).asNondeterministic()(expr(expression))


def release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def broadcast_cached_model[T](
    spark: SparkSession, factory: Callable[..., T], *factory_args
) -> Callable[[], T]:
    """Broadcast the data for a model of bounded size and return a getter for ``factory(*factory_args)``.

    Workers cache broadcast values across tasks, so each builds the model only once. See also `temporary_models`.
    """
    broadcast = spark.sparkContext.broadcast({"data": factory_args})
    if cleanup_stack := _RELEASES.get():
        cleanup_stack.callback(broadcast.destroy)

    def get_model() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_model


@contextmanager
def temporary_models() -> Iterator[None]:
    """Destroy the models broadcast within this context on exit. DataFrames that use them must be written first."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_RELEASES.reset, _RELEASES.set(cleanup_stack))
        yield


class MemoCache(dict):
    """A bounded cache where ``cache[key]`` memoizes ``function(key)``. It is cleared when full, without affecting results."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key: str | bytes):
        value = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value
