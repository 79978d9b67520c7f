"""Tests that splitting rows by key is exact and that updates do not shuffle unmatched rows."""

from collections import Counter

import pytest

from halocline.operators import sieve
from halocline.plans.upsert import update
from halocline.runtime import create_local_dataframe
from halocline.sources.warehouse import Replace, Warehouse


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_split_by_keys_matches_semi_and_anti_joins(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    null_keys = [(None, "1"), (1, None), (None, None)]
    stored_rows = [
        (7, *key) for key in [*((n, str(n % 5)) for n in range(300)), *null_keys]
    ] * 2
    df = create_local_dataframe(spark, stored_rows, "v int, a bigint, b string")
    keys_df = create_local_dataframe(
        spark,
        [*((n, str(n % 5)) for n in range(0, 400, 9)), *null_keys] * 2,
        "a int, b string",
    )
    for actual_df, join_type in zip(
        sieve.split_by_keys(df, keys_df), ("left_semi", "left_anti")
    ):
        assert Counter(actual_df.collect()) == Counter(
            df.join(keys_df, ["a", "b"], join_type).select(df.columns).collect()
        )


def test_update_without_broadcast_preserves_order_of_unmatched_rows(
    spark, tmp_path, as_if_large
):
    stored_rows = [(n * 37 % 100, "old") for n in range(100)]
    warehouse = Warehouse(spark, str(tmp_path)).commit(
        Replace("t", create_local_dataframe(spark, stored_rows, "k int, v string"))
    )
    updates_df = create_local_dataframe(
        spark, [(key, "new") for key in range(10)], "k int, v string"
    )
    written_rows = list(
        map(
            tuple,
            update(warehouse, "t", updates_df, updates_df.select("k")).rows.collect(),
        )
    )
    assert written_rows == [row for row in stored_rows if row[0] >= 10] + [
        (key, "new") for key in range(10)
    ]
