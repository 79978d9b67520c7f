"""Test that bin assignment generates methods small enough for the JVM to JIT-compile."""

import re
from bisect import bisect_left
from collections import Counter

from halocline.operators.binning import aggregate_by_bins

MAX_COMPILED_METHOD_BYTES = 8000


def test_binning_with_max_edges_stays_under_jit_method_size_limit(spark, capsys):
    bin_edges = [
        [float(edge) for edge in range(count)] for count in (63, 63, 63, 63, 11, 1, 0)
    ]
    df = spark.range(-2, 140).selectExpr("id / 2 AS x", "1 AS one")
    binned_df = aggregate_by_bins(
        df,
        [f"x + {offset}" for offset in range(len(bin_edges))],
        bin_edges,
        "one",
        by="one",
    )
    expected = Counter(
        tuple(
            bisect_left(edges, n / 2 + offset) for offset, edges in enumerate(bin_edges)
        )
        for n in range(-2, 140)
    )
    assert {tuple(row.bins): row["count"] for row in binned_df.collect()} == expected
    binned_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_COMPILED_METHOD_BYTES
    )
