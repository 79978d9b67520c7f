"""Similarity search over stored embeddings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from halocline.operators.similarity import (
    PAIR_KEY,
    find_exact_neighbours,
    expand_matches_to_duplicates,
    build_neighbourhoods,
    prepare_vectors,
    rank_duplicates,
    refine_matches,
    sample_true_pairs,
    search_index,
    train_centroids,
    tune_probes,
    with_nearest_cells,
)
from halocline.runtime import materialize, scratch, together
from halocline.sources.warehouse import Replace, Warehouse

log = logging.getLogger(__name__)

TOP_MATCHES = 5
INDEX = "vector_index"
CENTROIDS = "vector_index_centroids"
PROBES = "vector_index_probes"


def vector_search(
    spark: SparkSession, data_dir: str, k: int = TOP_MATCHES
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each valid vector by cosine similarity, with their labels.

    The computation is quadratic in the number of distinct vectors and is distributed evenly across the cluster.
    """
    vectors = Warehouse(spark, data_dir).read("embeddings")
    labels = vectors.selectExpr("vec_id AS match_id", "label")
    matches = find_exact_neighbours(prepare_vectors(vectors), k).join(
        labels, "match_id"
    )
    return matches.select("query_id", "place", "match_id", "label", "similarity")


def vector_search_approximate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_MATCHES,
    recall: float = 0.9,
) -> DataFrame:
    """Build and save an index, then search it for approximate nearest neighbours at the target ``recall``.

    Probes are first tuned to twice the allowed miss rate, because comparing each vector with its neighbours'
    neighbours recovers most misses at much lower cost. If recall on a sample falls short, the probes are
    retuned to meet the target without refinement. The measured recall and the fraction of pairs compared
    are saved as index metadata.
    """
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    vectors = prepare_vectors(warehouse.read("embeddings"))
    with scratch(spark) as materializer:
        ranked = materializer(rank_duplicates(vectors, k))
        centroids = train_centroids(ranked.filter("copy = 1"), k, materializer)
        entries = with_nearest_cells(ranked, centroids, 1).drop("turn")
        staged = warehouse.stage(Replace(CENTROIDS, centroids), Replace(INDEX, entries))
        index, centroids = map(warehouse.including(staged).read, (INDEX, CENTROIDS))
        true_pairs = sample_true_pairs(index, centroids, k, materializer)
        for probe_miss_rate in (min(2 * (1 - recall), 1), (1 - recall) / 2):
            staged |= warehouse.stage(
                Replace(PROBES, tune_probes(true_pairs, 1 - probe_miss_rate))
            )
            candidates, cell_pair_count = search_index(
                index,
                centroids,
                warehouse.including(staged).read(PROBES),
                k,
                materializer,
            )
            neighbourhoods = materializer(build_neighbourhoods(candidates, k))
            top_matches = materialize(
                refine_matches(candidates, neighbourhoods, index, k)
            )
            metrics = _compute_search_metrics(
                true_pairs, top_matches, index, cell_pair_count, neighbourhoods
            )
            if metrics["recall"] >= recall:
                break
    warehouse.publish(staged, {INDEX: metrics})
    log.info(
        "Recall on the sample is %(recall).3f, from comparing %(pair_share).3f of all pairs",
        metrics,
    )
    return expand_matches_to_duplicates(vectors, top_matches, k)


def _compute_search_metrics(
    true_pairs: DataFrame,
    top_matches: DataFrame,
    index: DataFrame,
    cell_pair_count: int,
    neighbourhoods: DataFrame,
) -> dict:
    def count_pairs(left: DataFrame, right: DataFrame, *key: str) -> float:
        group_sizes = (
            left.groupBy(*key)
            .count()
            .join(right.groupBy(*key).count().toDF(*key, "others"), list(key))
        )
        return group_sizes.selectExpr(
            "coalesce(sum(double(count) * others), 0)"
        ).first()[0]

    sample_size, hit_count, neighbourhood_pair_count, total_pair_count = together(
        index.sparkSession,
        true_pairs.count,
        top_matches.join(true_pairs, PAIR_KEY, "left_semi").count,
        lambda: count_pairs(neighbourhoods, neighbourhoods, "centre"),
        lambda: count_pairs(index.filter("copy = 1"), index, "length"),
    )
    return {
        "recall": hit_count / sample_size if sample_size else 1.0,
        "pair_share": (cell_pair_count + neighbourhood_pair_count)
        / (total_pair_count or 1),
    }
