"""Tests that sharded index search matches per-cell probing while producing far fewer intermediate rows."""

import numpy as np

from halocline.operators import similarity
from halocline.runtime import materialize, create_local_dataframe
from tests.support.compare import assert_same_rows, collect_rows


def test_intermediate_rows_scale_with_shards_not_probes(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_SHARD_VALUES", 700)
    # Small integers produce duplicates and ties. The 2-D vectors have no centroid, so they share one cell.
    points = [
        *np.random.default_rng(1).integers(-2, 3, (300, 4)).astype(float).tolist(),
        [1.0, 0.0],
        [-1.0, 0.0],
    ]
    vectors_df = create_local_dataframe(
        spark, enumerate(points, -5), "vec_id bigint, embedding array<float>"
    )
    ranked_df = materialize(
        similarity.rank_duplicates(similarity.prepare_vectors(vectors_df), 2)
    )
    centroids_df = materialize(
        ranked_df.filter("vec_id % 10 = 3 AND length = 4").drop("copy")
    )
    index_df = materialize(
        similarity.with_nearest_cells(ranked_df, centroids_df, 1).drop("turn")
    )
    probe_counts_df = create_local_dataframe(
        spark, [(4, 12), (2, 1)], "length int, probes int"
    )
    intermediate_dfs = []

    def materialize_and_record(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[-1]

    neighbors_df, comparison_count = similarity.search_index(
        index_df, centroids_df, probe_counts_df, 2, materialize_and_record
    )
    probes_df = materialize(
        similarity.assign_probe_cells(index_df, centroids_df, probe_counts_df)
    )
    assert_same_rows(
        neighbors_df,
        collect_rows(similarity.find_nearest_in_cells(probes_df, index_df, 2)),
    )
    assert (
        comparison_count
        == probes_df.join(index_df.select("length", "cell"), ["length", "cell"]).count()
    )
    assert (
        max(df.count() for df in intermediate_dfs)
        <= 2 * 3 * len(points)
        < probes_df.count()
    )
