"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are hash-partitioned into shards, and each shard is sorted once per dimension. A query scans each
list starting from the highest contribution and scores every row it visits. The values at the current depth
give an upper bound for all unseen rows, so the query stops once that threshold cannot beat its kth result.

Each tile searches one shard for one block of queries and emits only their top k, so the cross product is never
materialized. Shards are searched in waves of increasing size, each pruned by the query's current kth score.
Early termination depends on the data: with dense vectors of equal norm, nearly every row is scored.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from halocline.functions.missing import is_finite
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.versions import top_per_key
from halocline.runtime import run_concurrently, materialize, get_parallelism

# Approximate number of vector components per shard or query block. A task needs about 60 bytes per component.
BLOCK_COMPONENTS = 1 << 22
MIN_SHARD_ROWS = 1000
WAVE_GROWTH = 8

_SCORE_BATCH_SIZE = 1 << 22
_BIGINT = np.iinfo(np.int64)
_TILE_KEYS = ["shard", "block"]


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x), clamped to the bigint range.

    Rows with a null vector, or a null or non-finite component, are dropped.
    """
    valid_vectors = vectors.filter(f"forall(embedding, x -> {is_finite('x')} IS TRUE)")
    return with_expressions(
        valid_vectors,
        embedding=f"transform(embedding, x -> floor({scale:d} * double(x)))",
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``; other columns are ignored. Ties go to the
    smaller id, and candidates with the query's own id are excluded. Shorter vectors, including empty ones,
    are zero-padded. Rows with a null id, vector or component are dropped, and the rest are deduplicated.
    Different queries with the same id are ranked together. Scores are clamped to the bigint range.
    """
    spark = queries.sparkSession
    (queries, query_count, query_dim), (candidates, candidate_count, candidate_dim) = (
        run_concurrently(spark, _prepare_vectors, [queries, candidates])
    )
    rows_per_block = max(1, block_components // max(query_dim, candidate_dim, 1))
    num_blocks, num_shards = (
        max(1, math.ceil(count / rows_per_block))
        for count in (query_count, candidate_count)
    )
    concurrent_shards = math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    num_shards = max(
        num_shards, min(concurrent_shards, candidate_count // MIN_SHARD_ROWS)
    )

    def search_wave(asking: DataFrame, first_shard: int, last_shard: int) -> DataFrame:
        left = with_expressions(
            asking,
            block=_hash_partition(num_blocks),
            shard=f"explode(sequence({first_shard}L, {last_shard}L))",
        )
        wave_candidates = with_expressions(
            candidates, shard=_hash_partition(num_shards)
        ).filter(f"shard BETWEEN {first_shard} AND {last_shard}")
        right = with_expressions(
            wave_candidates, block=f"explode(sequence(0L, {num_blocks - 1}L))"
        )
        # Tiles are CPU-bound, so fix the partition count to stop AQE from coalescing them by size.
        num_partitions = min(
            4 * num_blocks * (last_shard - first_shard + 1), 16 * get_parallelism(spark)
        )
        left, right = (
            df.repartition(num_partitions, *_TILE_KEYS).groupBy(_TILE_KEYS)
            for df in (left, right)
        )
        return left.cogroup(right).applyInArrow(
            partial(_search_tile, k=k), "query_id long, vec_id long, score long"
        )

    select_top_k = partial(
        top_per_key,
        key=["query_id"],
        order=[desc("score"), "vec_id"],
        k=k,
        place="rank",
    )
    first_wave, *remaining_waves = _wave_ranges(num_shards, concurrent_shards)
    top_k = select_top_k(
        search_wave(
            with_expressions(queries, to_beat="CAST(NULL AS BIGINT)"), *first_wave
        )
    )
    for wave in remaining_waves:
        top_k = materialize(top_k)
        kth_scores = top_k.filter(f"rank = {k:d}").selectExpr(
            "query_id AS vec_id", "score AS to_beat"
        )
        top_k = select_top_k(
            union_by_name(
                [
                    top_k.drop("rank"),
                    search_wave(queries.join(kth_scores, "vec_id", "left"), *wave),
                ]
            )
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Per-dimension sorted indexes over a shard's vectors, which must be in ascending order of ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows_scored = 0
        self._rising = np.argsort(vectors, axis=0)
        self._falling = self._rising[::-1]

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> dict[str, np.ndarray]:
        """Return each query's top ``k`` rows that score at least its entry in ``min_scores``, unordered.

        Queries scan the lists in lockstep, doubling the depth, so each step is scored with one matrix multiplication.
        """
        num_rows = len(self.ids)
        # A rank key encodes the score and the tie-breaker (lowest row index first) as one exact number.
        rank_keys = np.full((len(queries), k), -np.inf, queries.dtype)
        active = np.arange(len(queries))
        seen = np.zeros(num_rows, bool)
        depth = 0
        while not seen.all():
            threshold = self._threshold(queries[active], depth)
            can_improve = threshold * num_rows - seen.argmin() > rank_keys[active].min(
                axis=1
            )
            active = active[can_improve & (threshold >= min_scores[active])]
            if not active.size:
                break
            step = slice(depth, 2 * depth + 1)
            weights = queries[active]
            next_seen = seen.copy()
            next_seen[self._falling[step, (weights >= 0).any(axis=0)]] = True
            next_seen[self._rising[step, (weights < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(next_seen & ~seen)
            seen = next_seen
            depth = step.stop

            new_keys = (
                _as_scores(weights @ self.vectors[new_rows].T) * num_rows - new_rows
            )
            new_keys[ids[active, None] == self.ids[new_rows]] = -np.inf
            rank_keys[active] = np.partition(
                np.hstack([rank_keys[active], new_keys]), -k, axis=1
            )[:, -k:]
            self.rows_scored += new_keys.size

        query_indices, slots = np.nonzero(
            rank_keys > (min_scores[:, None] - 1) * num_rows
        )
        scores = -(-rank_keys[query_indices, slots] // num_rows)
        rows = -rank_keys[query_indices, slots] % num_rows
        return {
            "query_id": ids[query_indices],
            "vec_id": self.ids[rows.astype(np.int64)],
            "score": scores.astype(np.int64),
        }

    def _threshold(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of rows not seen in any list before ``depth``."""
        dims = np.arange(self.vectors.shape[1])
        highest = self.vectors[self._falling[depth], dims]
        lowest = self.vectors[self._rising[depth], dims]
        return _as_scores(
            np.maximum(queries, 0) @ highest + np.minimum(queries, 0) @ lowest
        )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the distinct valid rows, their count and their maximum dimension.

    Embeddings are downcast to smallint when all components fit, to reduce shuffle size.
    """
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)"
    )
    deduplicated = materialize(
        valid_vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").distinct()
    )
    fits_smallint_expr = (
        "every(array_min(embedding) >= -32768 AND array_max(embedding) <= 32767)"
    )
    count, max_dim, fits_smallint = deduplicated.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 0)", fits_smallint_expr
    ).first()
    return (
        (
            with_expressions(
                deduplicated, embedding="CAST(embedding AS ARRAY<SMALLINT>)"
            )
            if fits_smallint
            else deduplicated
        ),
        count,
        max_dim,
    )


def _hash_partition(num_partitions: int) -> str:
    return f"pmod(xxhash64(vec_id, embedding), {num_partitions})"


def _wave_ranges(num_shards: int, wave_size: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive shard range of each wave. A wave produces about `WAVE_GROWTH` * k rows per query."""
    first_shard = 0
    while first_shard < num_shards:
        yield first_shard, min(first_shard + wave_size, num_shards) - 1
        first_shard = first_shard + wave_size
        wave_size = wave_size * WAVE_GROWTH


def _search_tile(asking: pa.Table, stored: pa.Table, *, k: int) -> pa.Table:
    if not asking.num_rows or not stored.num_rows:
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )
    stored = stored.sort_by("vec_id")
    dim = max(
        1,
        *(
            pc.max(pc.list_value_length(table["embedding"])).as_py()
            for table in (asking, stored)
        ),
    )
    queries = _to_padded_matrix(asking, dim)
    vectors = _to_padded_matrix(stored, dim)
    # Doubles multiply fastest and are exact below 2^53. Beyond that, use Python's arbitrary-precision integers.
    score_bound = (
        math.prod(
            max(-int(matrix.min()), int(matrix.max()), 1)
            for matrix in (queries, vectors)
        )
        * dim
    )
    dtype = np.float64 if (score_bound + 2) * len(vectors) < 2**53 else object

    sorted_lists = SortedLists(stored["vec_id"].to_numpy(), vectors.astype(dtype))
    min_scores = np.array(
        [
            -np.inf if score is None else score
            for score in asking["to_beat"].to_pylist()
        ],
        dtype,
    )
    num_batches = min(
        len(queries), math.ceil(len(queries) * len(vectors) / _SCORE_BATCH_SIZE)
    )
    batched_args = (
        np.array_split(values, num_batches)
        for values in (asking["vec_id"].to_numpy(), queries.astype(dtype), min_scores)
    )
    return pa.concat_tables(
        pa.table(sorted_lists.search(*batch, k)) for batch in zip(*batched_args)
    )


def _to_padded_matrix(vectors: pa.Table, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors["embedding"]).to_numpy()
    matrix = np.zeros((vectors.num_rows, dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        vectors["embedding"]
    ).to_numpy()
    return matrix


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(_BIGINT.min, _BIGINT.max)
        if products.dtype == object
        else products
    )
