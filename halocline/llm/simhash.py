"""Near-duplicate detection with SimHash, using pivot distance tables to prune candidate pairs.

By the triangle inequality, if two fingerprints differ in k bits, their Hamming distances to any pivot
differ by at most k. Pairs that exceed this bound for any pivot are pruned, and the rest are verified.
Because that check is pairwise, fingerprints are first bucketed so that every near-duplicate pair shares
at least one bucket (the ``cell`` column). Each bucket emits a spanning forest rather than all its pairs.

A large cluster of near-duplicates causes bucket skew. Searching random partitions of the oversized buckets
connects most of the cluster in linear time. Only the remaining unmerged fingerprints are then compared with
all members of their finer-grained buckets.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from xxhash import xxh64_intdigest

from halocline.functions.sql import aliased_columns
from halocline.llm.components import connected_components
from halocline.llm.frames import TEXT, pack_columns, unpack_columns
from halocline.llm.workers import apply_elementwise
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.skew import salted_join
from halocline.runtime import materialize, get_parallelism

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PIVOTS = 32

# Target average number of fingerprints per bucket.
MEAN_CELL_ROWS = 128
MAX_BLOCKS_SHARED = 4

# Larger buckets are split into partitions of about this size. A tile, the unit of work, compares two partitions.
PART_ROWS = 1024
_BATCH_ROWS = 128


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash: the bitwise majority of the XXH64 hashes of the ASCII-lowercased word shingles.

    A text shorter than one shingle is treated as a single shingle. A text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    pivots: int = PIVOTS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    non-null ``doc_id`` in the connected component. The full text is hashed; null, empty and blank texts
    get fingerprint 0 and are matched like any other. Fingerprints are deduplicated for the search, but
    duplicate rows are preserved in the output. Other columns are ignored, and empty input gives empty output.
    """
    fingerprint_col = apply_elementwise(
        f"binary({TEXT})", lambda text: simhash(text, shingle_words), "long"
    )
    fingerprints = materialize(
        documents.select("doc_id", fingerprint_col.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(first_id="min(doc_id)")
        )
    )
    roots = connected_components(
        spanning_links(distinct_fingerprints, max_distance, pivots)
    ).toDF("fingerprint", "root")
    with_roots = with_expressions(
        distinct_fingerprints.join(roots, "fingerprint", "left"),
        root="coalesce(root, fingerprint)",
    )
    component_ids = materialize(
        with_roots.groupBy("root").agg(*aliased_columns(component_id="min(first_id)"))
    )
    components = materialize(
        salted_join(with_roots, component_ids, ["root"], "fingerprint").select(
            "fingerprint", "component_id"
        )
    )
    return salted_join(fingerprints, components, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each `near_duplicates` component.

    Rows are identified by id and text, so exact duplicates are kept once and different documents that
    share an id are treated separately. All columns are preserved, regardless of name.
    """
    row_key = (
        f"struct(doc_id IS NULL AS unnamed, doc_id AS id, xxhash64({TEXT}) AS digest)"
    )
    packed = pack_columns(documents, doc_id=row_key, text="text")
    components = near_duplicates(packed, shingle_words, max_distance)
    # Deduplication and the join use the same string key, so the texts are shuffled only once.
    canonical_keys = materialize(
        components.filter("doc_id = component_id")
        .selectExpr("string(doc_id) AS key")
        .distinct()
    )
    return unpack_columns(
        packed.selectExpr("box", "string(doc_id) AS key")
        .dropDuplicates(["key"])
        .join(canonical_keys, "key")
    )


def spanning_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, pivots: int = PIVOTS
) -> DataFrame:
    """Return edges (``one``, ``other``) between distinct fingerprints that span each near-duplicate component."""
    members = _assign_buckets(
        fingerprints.select("fingerprint"),
        bucket_masks(fingerprints.count(), max_distance),
    )
    partition_counts = members.groupBy("cell").agg(
        *aliased_columns(parts=f"ceil(count(*) / {PART_ROWS})")
    )
    skewed_buckets = materialize(partition_counts.filter("parts > 1"))
    with_counts = salted_join(members, skewed_buckets, ["cell"], "fingerprint", "left")
    edges = _search(_tiles_within_partitions(with_counts), max_distance, pivots)
    if skewed_buckets.isEmpty():
        return edges
    roots = connected_components(edges).toDF("fingerprint", "root")
    skewed_members = with_expressions(
        with_counts.filter("parts > 1").join(roots, "fingerprint", "left"),
        root="coalesce(root, fingerprint)",
    )
    refined_members = _refine_unmerged_buckets(
        materialize(skewed_members.select("fingerprint", "root", "cell")),
        bucket_masks(inf, max_distance),
    )
    return union_by_name(
        [
            roots.toDF("one", "other"),
            _search(_cross_component_tiles(refined_members), max_distance, pivots),
        ]
    )


def _assign_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    bucket_exprs = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    return fingerprints.selectExpr("*", f"explode(array({bucket_exprs})) AS cell")


def _tiles_within_partitions(members: DataFrame) -> DataFrame:
    """Build tiles that compare each bucket partition with itself. A non-skewed bucket is a single partition."""
    partitioned = with_expressions(
        members, part="pmod(xxhash64(cell, fingerprint), coalesce(parts, 1))"
    )
    tiles = _repartition_and_group(partitioned, "cell", "part").agg(
        *aliased_columns(ones="collect_list(fingerprint)")
    )
    return tiles.filter("size(ones) > 1").selectExpr("ones", "ones AS others")


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple components.

    Adds the bucket's ``size``, the root of its largest component (``main``) and the number of members
    outside that component (``strays``).
    """
    component_sizes = members.groupBy("cell", "root").count()
    bucket_stats = component_sizes.groupBy("cell").agg(
        *aliased_columns(
            size="sum(count)",
            main="max_by(root, struct(count, root))",
            strays="sum(count) - max(count)",
        )
    )
    return salted_join(
        members, materialize(bucket_stats.filter("strays > 0")), ["cell"], "fingerprint"
    )


def _refine_unmerged_buckets(skewed_members: DataFrame, masks: list[int]) -> DataFrame:
    """Rebucket with the finer ``masks``, keeping only buckets that contain an unmerged fingerprint.

    Every missing edge has an unmerged endpoint, i.e. one outside its original bucket's largest component.
    """
    unmerged = (
        _multi_component_buckets(skewed_members)
        .filter("root != main")
        .select("fingerprint")
        .distinct()
    )
    target_buckets = materialize(
        _assign_buckets(unmerged, masks).select("cell").distinct()
    )
    distinct_members = _repartition_and_group(skewed_members, "fingerprint").agg(
        *aliased_columns(root="min(root)")
    )
    return materialize(
        salted_join(
            _assign_buckets(distinct_members, masks),
            target_buckets,
            ["cell"],
            "fingerprint",
            "left_semi",
        )
    )


def _cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare the members outside each bucket's largest component with all its members."""
    split_count_exprs = {
        "bands": f"ceil(strays / {PART_ROWS})",
        "parts": f"ceil(size / {PART_ROWS})",
    }
    hashed = with_expressions(
        _multi_component_buckets(members),
        draw="xxhash64(fingerprint)",
        **split_count_exprs,
    )
    unmerged = hashed.filter("root != main").select(
        "cell",
        *aliased_columns(
            band="pmod(draw, bands)",
            part="explode(sequence(0L, parts - 1))",
            one="fingerprint",
        ),
    )
    all_members = hashed.select(
        "cell",
        *aliased_columns(
            band="explode(sequence(0L, bands - 1))",
            part="pmod(draw, parts)",
            other="fingerprint",
        ),
    )
    tiles = _repartition_and_group(
        union_by_name([unmerged, all_members]), "cell", "band", "part"
    )
    return tiles.agg(
        *aliased_columns(ones="collect_list(one)", others="collect_list(other)")
    ).select("ones", "others")


def _repartition_and_group(members: DataFrame, *key: str) -> GroupedData:
    """Group with a fixed partition count. The partitions are small but CPU-heavy, so AQE must not coalesce them."""
    return members.repartition(get_parallelism(members.sparkSession), *key).groupBy(
        *key
    )


def _search(tiles: DataFrame, max_distance: int, pivots: int) -> DataFrame:
    """Return a spanning forest of the near-duplicate edges between ``ones`` and ``others`` in each tile."""
    pivot_hashes = np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(pivots)], np.uint64
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [np.empty((2, 0), np.int64)]
            for ones, others in zip(batch["ones"], batch["others"]):
                forests.append(
                    _spanning_forest(
                        ones.values.to_numpy(),
                        others.values.to_numpy(),
                        pivot_hashes,
                        max_distance,
                    )
                )
            yield pa.record_batch(list(np.hstack(forests)), names=["one", "other"])

    return tiles.mapInArrow(search_batches, "one long, other long")


def bucket_masks(count: float, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two near-duplicate fingerprints match under at least one.

    When split into ``max_distance + n`` blocks, they share at least ``n``. A larger ``count`` uses a larger ``n``.
    """
    choices = range(1, MAX_BLOCKS_SHARED + 1)
    num_shared = next(
        (
            n
            for n in choices
            if count <= MEAN_CELL_ROWS << BITS * n // (max_distance + n)
        ),
        choices[-1],
    )
    block_masks = [
        sum(1 << bit for bit in range(n, BITS, max_distance + num_shared))
        for n in range(max_distance + num_shared)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, num_shared)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per pivot and one column per fingerprint."""
    return np.bitwise_count(pivots[:, None] ^ fingerprints.view(np.uint64)).astype(
        np.int8
    )


def candidate_pairs(
    table: np.ndarray, other_table: np.ndarray, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Return the column index pairs whose distances to every pivot differ by at most ``max_distance``."""
    return np.nonzero(
        np.abs(table[:, :, None] - other_table[:, None, :]).max(axis=0) <= max_distance
    )


def _spanning_forest(
    ones: np.ndarray, others: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of edges from each non-root fingerprint in a tile to its component's smallest one."""
    nodes, node_indices = np.unique(np.concatenate([ones, others]), return_inverse=True)
    table = pivot_distances(nodes, pivots)
    bits = nodes.view(np.uint64)
    labels = np.arange(len(nodes))
    columns = node_indices[len(ones) :]
    other_table = table.take(columns, axis=1)
    for start in range(0, len(ones), _BATCH_ROWS):
        rows = node_indices[start : min(start + _BATCH_ROWS, len(ones))]
        row_indices, column_indices = candidate_pairs(
            table.take(rows, axis=1), other_table, max_distance
        )
        src = rows[row_indices]
        dst = columns[column_indices]
        is_match = np.bitwise_count(bits[src] ^ bits[dst]) <= max_distance
        labels = _merge_labels(labels, src[is_match], dst[is_match])
    is_non_root = nodes[labels] != nodes
    return np.stack([nodes[is_non_root], nodes[labels[is_non_root]]])


def _merge_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the components of each edge using vectorized union-find with path compression, keeping the smaller root."""
    while (labels[one] != labels[other]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[one], labels[other]),
            np.minimum(labels[one], labels[other]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
