"""Top-k cosine similarity search over dense vectors, either exact or with an inverted file (IVF) index.

Both searches split the work into tiles of bounded size. A task multiplies a tile's two matrices and emits
only each query's top matches, so the cross join is never materialized. Duplicate vectors are searched once.
The input has ``vec_id`` and ``embedding`` columns; only vectors of the same length are compared.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from halocline.functions.missing import is_finite
from halocline.functions.sql import literal, aliased_columns
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.skew import (
    MIN_TILE_ROWS,
    TILE_COLUMNS,
    TILES_PER_TASK,
    salted_join,
    tile_skewed_keys,
)
from halocline.operators.versions import top_per_key
from halocline.runtime import Materializer

# Similarities are rounded to six decimals before they are ranked.
_SCALE = 10**6

MAX_TILE_ROWS = 16_384
_PRODUCTS_PER_CHUNK = 1 << 21

# Approximate limit on the number of vector elements in an index shard or a query block.
MAX_SHARD_VALUES = 1 << 23
_QUERIES_PER_CHUNK = 4096

# For n vectors of the same length, the index has this factor times sqrt(n) cells.
CELL_COUNT_SQRT_FACTOR = 4
_TRAINING_VECTORS_PER_CELL = 32
_TRAINING_PASSES = 2
_TUNING_QUERIES = 500

PAIR_KEY = ["first_copy", "match_id"]
_PAIR_SCHEMA = "first_copy bigint, match_id bigint, similarity double"

# A deterministic, uniformly distributed value in [0, 1].
_UNIFORM_HASH_EXPR = f"(xxhash64(vec_id) / {2.0**64}D + 0.5D)"


def prepare_vectors(vectors_df: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors and add their ``length`` and a 128-bit ``fingerprint`` for deduplication."""
    is_valid = f"forall(embedding, x -> {is_finite('x')} IS TRUE) AND exists(embedding, x -> x != 0)"
    fingerprint_expr = (
        "struct(xxhash64(1, embedding) AS high, xxhash64(2, embedding) AS low)"
    )
    return with_expressions(
        vectors_df.filter(is_valid),
        length="size(embedding)",
        fingerprint=fingerprint_expr,
    )


def rank_duplicates(prepared_df: DataFrame, k: int) -> DataFrame:
    """Rank each vector's duplicates by id and keep the first ``k + 1``; no others can be in a query's top ``k``."""
    vectors_df = prepared_df.select("vec_id", "embedding", "length", "fingerprint")
    return top_per_key(vectors_df, ["fingerprint"], ["vec_id"], k + 1, "copy").drop(
        "fingerprint"
    )


def find_exact_neighbours(prepared_df: DataFrame, k: int) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours as ``query_id``, ``place``, ``match_id`` and ``similarity``."""
    flat_index_df = with_expressions(rank_duplicates(prepared_df, k), cell="0")
    return expand_matches_to_duplicates(
        prepared_df,
        find_nearest_in_cells(flat_index_df.filter("copy = 1"), flat_index_df, k),
        k,
    )


def train_centroids(distinct_df: DataFrame, k: int, keep: Materializer) -> DataFrame:
    """Train the index centroids with spherical k-means. Each centroid's ``vec_id`` is its cell id.

    Training is distributed and covers all vector lengths at once, on a sample that grows with the cell count.
    """
    num_cells_expr = (
        f"least({CELL_COUNT_SQRT_FACTOR} * sqrt(count(*)), count(*) / {2 * k:d})"
    )
    fractions_df = distinct_df.groupBy("length").agg(
        *aliased_columns(
            share=f"{num_cells_expr} / count(*)", lowest=f"min({_UNIFORM_HASH_EXPR})"
        )
    )
    joined_df = salted_join(distinct_df, keep(fractions_df), ["length"], "vec_id")
    sample_df = keep(
        joined_df.filter(
            f"{_UNIFORM_HASH_EXPR} <= greatest({_TRAINING_VECTORS_PER_CELL} * share, lowest)"
        )
    )
    centroids_df = sample_df.filter(f"{_UNIFORM_HASH_EXPR} <= greatest(share, lowest)")
    # Normalized components are summed as scaled integers so that the result is independent of row order.
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    for _ in range(_TRAINING_PASSES):
        assigned_df = with_expressions(
            with_nearest_cells(sample_df, centroids_df, 1), norm=norm_expr
        )
        components_df = assigned_df.selectExpr(
            "length", "cell AS vec_id", "norm", "posexplode(embedding) AS (axis, x)"
        )
        sums_df = components_df.groupBy("length", "vec_id", "axis").agg(
            *aliased_columns(x=f"float(sum(bigint(x / norm * {_SCALE})))")
        )
        updated_df = sums_df.groupBy("length", "vec_id").agg(
            *aliased_columns(embedding="sort_array(collect_list(struct(axis, x))).x")
        )
        centroids_df = keep(updated_df.filter("exists(embedding, x -> x != 0)"))
    return centroids_df


def with_nearest_cells(
    vectors_df: DataFrame, centroids_df: DataFrame, count: int
) -> DataFrame:
    """Return a row for each of a vector's ``count`` nearest cells, with the ``cell`` and its 1-based rank, ``turn``."""
    nearest_df = _find_top_k_pairs(
        with_expressions(vectors_df, cell="0"),
        with_expressions(centroids_df, cell="0"),
        count,
    )
    cell_ranks_df = nearest_df.selectExpr(
        "first_copy AS vec_id", "match_id AS cell", "place AS turn"
    )
    return (
        vectors_df.drop("cell", "turn")
        .join(cell_ranks_df, "vec_id", "left")
        .fillna({"cell": 0, "turn": 1})
    )


def sample_true_pairs(
    index_df: DataFrame, centroids_df: DataFrame, k: int, keep: Materializer
) -> DataFrame:
    """Return the exact top ``k`` for a bounded query sample, with the probe rank (``turn``) of each match's cell.

    Queries come from the opposite end of the hash range to the training sample, which minimizes overlap.
    """
    fractions_df = keep(
        index_df.filter("copy = 1")
        .groupBy("length")
        .agg(*aliased_columns(share=f"{_TUNING_QUERIES} / count(*)"))
    )
    queries_df = keep(
        salted_join(
            index_df.filter("copy = 1"), fractions_df, ["length"], "vec_id"
        ).filter(f"{_UNIFORM_HASH_EXPR} >= 1 - share")
    )
    (max_cells,) = (
        centroids_df.groupBy("length")
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()
    )
    cell_ranks_df = with_nearest_cells(queries_df, centroids_df, max_cells).selectExpr(
        "vec_id AS first_copy", "cell", "turn"
    )
    true_pairs_df = _find_top_k_pairs(
        with_expressions(queries_df, cell="0"),
        with_expressions(index_df, cell="0"),
        k + 1,
    ).filter("match_id != first_copy")
    match_cells_df = true_pairs_df.join(
        index_df.selectExpr("vec_id AS match_id", "length", "cell"), "match_id"
    )
    return keep(
        match_cells_df.join(cell_ranks_df, ["first_copy", "cell"]).select(
            *PAIR_KEY, "length", "turn"
        )
    )


def tune_probes(true_pairs_df: DataFrame, recall: float) -> DataFrame:
    """Return, per vector ``length``, the number of cell ``probes`` needed to reach ``recall`` on ``true_pairs_df``."""
    probes_expr = (
        f"int(percentile_disc({literal(float(recall))}) WITHIN GROUP (ORDER BY turn))"
    )
    return true_pairs_df.groupBy("length").agg(*aliased_columns(probes=probes_expr))


def assign_probe_cells(
    index_df: DataFrame, centroids_df: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return one row for each distinct vector and each ``cell`` that `search_index` probes for it."""
    (max_probes,) = probes.selectExpr("coalesce(max(probes), 1)").first()
    nearest_df = with_nearest_cells(
        index_df.filter("copy = 1"), centroids_df, max_probes
    )
    return salted_join(nearest_df, probes, ["length"], "vec_id").filter(
        "turn <= probes"
    )


def search_index(
    index_df: DataFrame,
    centroids_df: DataFrame,
    probes: DataFrame,
    k: int,
    keep: Materializer,
) -> tuple[DataFrame, int]:
    """Return the equivalent of `find_nearest_in_cells` over `assign_probe_cells`, and the number of pairs compared.

    Each query is shuffled once per index shard rather than once per probed cell. The task receives the
    centroids, selects the cells locally, and emits only the query's top matches across those cells.
    """
    target_tiles = (
        TILES_PER_TASK * index_df.sparkSession.sparkContext.defaultParallelism
    )
    sizes_df = index_df.groupBy("length").agg(
        *aliased_columns(
            n="count(*)", shards=f"ceil(count(*) * length / {MAX_SHARD_VALUES})"
        )
    )
    num_blocks_expr = (
        f"greatest(shards, ceil(least({target_tiles} / shards, n / {MIN_TILE_ROWS})))"
    )
    layout_df = keep(
        with_expressions(sizes_df, blocks=num_blocks_expr).join(probes, "length")
    )
    (max_tiles,) = layout_df.selectExpr(
        f"greatest(max(blocks * shards), {target_tiles})"
    ).first()

    def assign_tiles(
        vectors_df: DataFrame, hashed_axis: str | None = None
    ) -> DataFrame:
        tiled_df = salted_join(vectors_df, layout_df, ["length"], "vec_id")
        for axis in ("block", "shard"):
            hash_expr = f"pmod(xxhash64(vec_id), {axis}s)"
            replicate_expr = f"explode(sequence(0L, {axis}s - 1))"
            tiled_df = with_expressions(
                tiled_df, **{axis: hash_expr if axis == hashed_axis else replicate_expr}
            )
        return tiled_df

    key = ["length", "block", "shard"]
    queries_df = assign_tiles(index_df.filter("copy = 1"), "block").select(
        *key, "vec_id", "embedding", "probes"
    )
    corpus_df = union_by_name(
        [assign_tiles(index_df, "shard"), assign_tiles(centroids_df)]
    ).select(*key, "vec_id", "embedding", "cell")
    # Tiles are hash partitioned, so use enough partitions to make collisions rare.
    queries_df, corpus_df = (
        df.toDF(*df.columns).repartition(8 * max_tiles, *key)
        for df in (queries_df, corpus_df)
    )
    tiles = queries_df.groupBy(key).cogroup(corpus_df.groupBy(key))
    candidates_df = keep(
        tiles.applyInArrow(
            partial(_search_shard, k + 1), f"{_PAIR_SCHEMA}, compared bigint"
        )
    )
    top_matches_df = top_per_key(
        candidates_df.drop("compared"),
        ["first_copy"],
        [desc("similarity"), "match_id"],
        k + 1,
    )
    return (
        keep(top_matches_df),
        candidates_df.selectExpr("coalesce(sum(compared), 0)").first()[0],
    )


def find_nearest_in_cells(
    queries_df: DataFrame, index_df: DataFrame, k: int
) -> DataFrame:
    """Return each distinct query's top ``k + 1`` matches in its cells, so ``k`` remain without the self-match."""
    return _find_top_k_pairs(queries_df, index_df, k + 1)


def build_neighbourhoods(best: DataFrame, k: int) -> DataFrame:
    """Return, per ``centre``, the ``vec_id`` of its ``2k + 1`` closest forward and reverse neighbours."""
    edge_dfs = (
        best.select(*pair, "similarity").toDF("centre", "vec_id", "similarity")
        for pair in (PAIR_KEY, PAIR_KEY[::-1])
    )
    graph_df = (
        union_by_name(edge_dfs)
        .groupBy("centre", "vec_id")
        .agg(*aliased_columns(similarity="max(similarity)"))
    )
    return top_per_key(
        graph_df, ["centre"], [desc("similarity"), "vec_id"], 2 * k + 1
    ).select("centre", "vec_id")


def refine_matches(
    best: DataFrame, neighbourhoods_df: DataFrame, index_df: DataFrame, k: int
) -> DataFrame:
    """Refine the result of `find_nearest_in_cells` with neighbours of neighbours, which are often matches too.

    Vectors are compared within each group from `build_neighbourhoods`, so they are shuffled once per group rather
    than once per pair. A pair is emitted only if it scores at least as high as its query's current last match.
    """
    thresholds_df = best.filter(f"place = {k + 1:d}").selectExpr(
        "first_copy AS vec_id", "similarity AS to_beat"
    )
    vectors_df = with_expressions(
        index_df.join(thresholds_df, "vec_id", "left"),
        to_beat="if(copy = 1, coalesce(to_beat, -1), double('inf'))",
    )
    members_df = salted_join(
        neighbourhoods_df,
        vectors_df.select("vec_id", "length", "embedding", "to_beat"),
        ["vec_id"],
        "centre",
    )
    groups_df = members_df.groupBy("centre", "length").agg(
        *aliased_columns(members="collect_list(struct(vec_id, embedding, to_beat))")
    )
    candidates_df = union_by_name(
        [
            best.drop("place"),
            groups_df.mapInArrow(_compare_neighbourhood_members, _PAIR_SCHEMA),
        ]
    )
    deduplicated_df = candidates_df.groupBy(PAIR_KEY).agg(
        *aliased_columns(similarity="max(similarity)")
    )
    return top_per_key(
        deduplicated_df, ["first_copy"], [desc("similarity"), "match_id"], k + 1
    )


def expand_matches_to_duplicates(
    prepared_df: DataFrame, best: DataFrame, k: int
) -> DataFrame:
    """Expand each distinct vector's top ``k + 1`` into ``k`` matches per duplicate, excluding self-matches."""
    queries_df = prepared_df.selectExpr("fingerprint", "vec_id AS query_id")
    canonical_ids_df = queries_df.groupBy("fingerprint").agg(
        expr("min(query_id) AS first_copy")
    )
    matches_df = salted_join(
        queries_df,
        canonical_ids_df.join(best.drop("place"), "first_copy"),
        ["fingerprint"],
        "query_id",
    )
    neighbours_df = top_per_key(
        matches_df.filter("match_id != query_id"),
        ["query_id"],
        [desc("similarity"), "match_id"],
        k,
    )
    return neighbours_df.select("query_id", "place", "match_id", "similarity")


def _find_top_k_pairs(queries_df: DataFrame, corpus_df: DataFrame, k: int) -> DataFrame:
    """Return, per query (``first_copy``), the ``k`` most similar vectors of the same length in its cells."""
    key = ["length", "cell"]
    columns = ["length", "cell", "vec_id", "embedding"]
    left_df, right_df = tile_skewed_keys(
        queries_df.select(columns),
        corpus_df.select(columns),
        key,
        "vec_id",
        "vec_id",
        MAX_TILE_ROWS,
    )

    def search_tile(asking: pa.Table, stored: pa.Table) -> pa.Table:
        query_ids, match_ids, scores = (np.empty(0, np.int64),) * 3
        if asking.num_rows and stored.num_rows:
            stored = stored.sort_by("vec_id")
            match_idx, scores = _top_k_by_cosine(
                _normalize_rows(asking), _normalize_rows(stored), k
            )
            query_ids = np.repeat(
                asking.column("vec_id").to_numpy(), match_idx.shape[1]
            )
            match_ids = stored.column("vec_id").to_numpy()[match_idx.ravel()]
        return pa.table(
            {
                "first_copy": query_ids,
                "match_id": match_ids,
                "similarity": scores.ravel() / _SCALE,
            }
        )

    # Both sides share a lineage, so re-alias one side's columns to avoid ambiguous references.
    tiles = left_df.groupBy(*key, *TILE_COLUMNS).cogroup(
        right_df.toDF(*right_df.columns).groupBy(*key, *TILE_COLUMNS)
    )
    candidates_df = tiles.applyInArrow(search_tile, _PAIR_SCHEMA)
    return top_per_key(
        candidates_df, ["first_copy"], [desc("similarity"), "match_id"], k
    )


def _search_shard(k: int, asking: pa.Table, stored: pa.Table) -> pa.Table:
    """Return each query's top ``k`` in its nearest cells, with its comparison count (``compared``) on its first row.

    Rows of ``stored`` with a null cell are the centroids. Sort keys are packed as in `_top_k_by_cosine`.
    """
    columns = [*PAIR_KEY, "similarity", "compared"]
    results = [
        pa.table(
            [
                np.empty(0, dtype)
                for dtype in (np.int64, np.int64, np.float64, np.int64)
            ],
            columns,
        )
    ]
    if (
        not asking.num_rows
        or not stored.num_rows
        or stored["cell"].null_count == stored.num_rows
    ):
        return results[0]
    centroids, corpus = (
        stored.filter(predicate(stored["cell"])).sort_by("vec_id")
        for predicate in (pc.is_null, pc.is_valid)
    )
    corpus_vectors = _normalize_rows(corpus)
    corpus_size = corpus.num_rows
    centroid_vectors = (
        _normalize_rows(centroids) if centroids.num_rows else corpus_vectors[:1]
    )
    cell_idx = np.searchsorted(
        centroids["vec_id"].to_numpy(), corpus["cell"].to_numpy()
    )
    cell_sizes = np.bincount(cell_idx, minlength=len(centroid_vectors))
    step = _PRODUCTS_PER_CHUNK // _QUERIES_PER_CHUNK
    rows_by_cell = np.split(
        np.argsort(cell_idx, kind="stable"), cell_sizes.cumsum()[:-1]
    )
    cell_chunks = [
        (cell, rows[start : start + step])
        for cell, rows in enumerate(rows_by_cell)
        for start in range(0, len(rows), step)
    ]
    for offset in range(0, asking.num_rows, _QUERIES_PER_CHUNK):
        query_chunk = asking.slice(offset, _QUERIES_PER_CHUNK)
        query_vectors = _normalize_rows(query_chunk)
        probed_cells, _ = _top_k_by_cosine(
            query_vectors, centroid_vectors, query_chunk["probes"][0].as_py()
        )
        is_probed = np.zeros((len(centroid_vectors), len(query_vectors)), bool)
        is_probed[probed_cells, np.arange(len(query_vectors))[:, None]] = True
        scaled_queries = query_vectors * _SCALE
        top_k = np.full((len(query_vectors), k), np.inf)
        for cell, rows in cell_chunks:
            probing_idx = np.flatnonzero(is_probed[cell])
            scores = corpus_vectors[rows] @ scaled_queries[probing_idx].T
            may_improve = (
                np.rint(scores.max(axis=0)) * -corpus_size <= top_k[probing_idx, -1]
            )
            sort_keys = np.hstack(
                [
                    top_k[probing_idx[may_improve]],
                    np.rint(scores[:, may_improve].T) * -corpus_size + rows,
                ]
            )
            top_k[probing_idx[may_improve]] = np.partition(sort_keys, k - 1)[:, :k]
        top_k.sort()
        query_idx, ranks = np.nonzero(np.isfinite(top_k))
        negative_scores, rows = np.divmod(
            top_k[query_idx, ranks].astype(np.int64), corpus_size
        )
        comparison_counts = np.where(
            ranks == 0, cell_sizes[probed_cells].sum(axis=1)[query_idx], 0
        )
        pair_ids = query_chunk["vec_id"].take(query_idx), corpus["vec_id"].take(rows)
        results.append(
            pa.table([*pair_ids, -negative_scores / _SCALE, comparison_counts], columns)
        )
    return pa.concat_tables(results)


def _compare_neighbourhood_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in batch["length"].unique():
            groups = batch["members"].filter(pc.equal(batch["length"], length))
            group_idx = groups.value_parent_indices().to_numpy()
            members = pa.RecordBatch.from_struct_array(groups.flatten())
            unit_vectors = _normalize_rows(members)
            ids = members["vec_id"].to_numpy()
            thresholds = members["to_beat"].to_numpy()
            for offset in range(1, pc.max(groups.value_lengths()).as_py()):
                left_idx = np.flatnonzero(group_idx[:-offset] == group_idx[offset:])
                similarities = (
                    np.rint(
                        np.einsum(
                            "ij,ij->i",
                            unit_vectors[left_idx] * _SCALE,
                            unit_vectors[left_idx + offset],
                        )
                    )
                    / _SCALE
                )
                for query_idx, match_idx in (
                    (left_idx, left_idx + offset),
                    (left_idx + offset, left_idx),
                ):
                    is_candidate = similarities >= thresholds[query_idx]
                    yield pa.record_batch(
                        [
                            ids[query_idx[is_candidate]],
                            ids[match_idx[is_candidate]],
                            similarities[is_candidate],
                        ],
                        [*PAIR_KEY, "similarity"],
                    )


def _normalize_rows(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat = pc.list_flatten(vectors.column("embedding"))
    matrix = flat.to_numpy().astype(np.float64).reshape(vectors.num_rows, -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_by_cosine(
    queries: np.ndarray, corpus: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``corpus`` row indices and scaled, rounded cosine similarities of each query's top ``k``, unsorted.

    Score and row index are packed losslessly into one sort key, so the partial sort breaks ties by lowest index.
    """
    corpus_size = len(corpus)
    effective_k = min(k, len(corpus))
    top_k_chunks = []
    for chunk in np.array_split(
        queries, math.ceil(len(queries) * corpus_size / _PRODUCTS_PER_CHUNK)
    ):
        sort_keys = (chunk * _SCALE) @ corpus.T
        np.rint(sort_keys, out=sort_keys)
        sort_keys *= -corpus_size
        sort_keys += np.arange(corpus_size)
        sort_keys.partition(effective_k - 1, axis=1)
        top_k_chunks.append(sort_keys[:, :effective_k].astype(np.int64))
    negative_scores, rows = np.divmod(np.concatenate(top_k_chunks), corpus_size)
    return rows, -negative_scores
