import random
import struct
from collections import Counter
from itertools import count

from xxhash import xxh64_intdigest

from halocline.llm import jobs
from halocline.llm.mixing import leaf_budgets, mix_sources
from tests.llm import samples
from tests.support.compare import collect_rows

SCHEMA = "doc_id long, domain string, lang string, source string, n_tokens long"
UNIFORM_WEIGHTS = {"domain": {}, "lang": {}, "source": {}}


def collect_budgets(spark, rows: list[tuple], weights: dict, *args) -> dict:
    budgets_df = leaf_budgets(samples.create_df(spark, rows, SCHEMA), weights, *args)
    samples.assert_no_python_or_cross_join(budgets_df)
    return {tuple(row.path): row.budget for row in budgets_df.collect()}


def test_unused_budget_is_redistributed_to_siblings_before_parent(spark):
    available_tokens = {
        ("x", "en", "a"): 100,
        ("x", "en", "b"): 4000,
        ("x", "de", "c"): 200,
        ("y", "en", "d"): 5700,
    }
    rows = [
        (doc_id, *path, tokens)
        for doc_id, (path, tokens) in enumerate(available_tokens.items())
    ]
    # Each domain gets half of 2,000 tokens. German fills only 200 of its 500, so English gets 800 (100 from source a).
    assert collect_budgets(spark, rows, UNIFORM_WEIGHTS, 0.2) == dict(
        zip(available_tokens, [100, 700, 200, 1000])
    )
    # With 9,000 tokens, domain x is exhausted at 4,300 of its 4,500. Only then does y get more than half.
    assert collect_budgets(spark, rows, UNIFORM_WEIGHTS, 0.9) == dict(
        zip(available_tokens, [100, 4000, 200, 4700])
    )


def test_path_specific_and_zero_weights(spark):
    rows = [(1, domain, lang, "s", 100) for domain in "xy" for lang in ("en", None)]
    weights = {"domain": {"x": 3}, "lang": {None: 0, ("y", None): 2}}
    assert collect_budgets(spark, rows, weights, 0.3) == {
        ("x", "en"): 90,
        ("x", None): 0,
        ("y", "en"): 10,
        ("y", None): 20,
    }
    assert sum(collect_budgets(spark, rows, weights, 50, 2).values()) == 600


def test_each_leaf_samples_shortest_prefix_that_meets_budget(spark, as_if_large):
    rng = random.Random(1)
    paths = [("x", "en", "hot")] * 6 + [
        ("x", "en", "b"),
        ("x", None, "b"),
        ("y", "de", None),
        ("y", "de", "e"),
    ]
    rows = [(doc_id, *rng.choice(paths), rng.randint(1, 300)) for doc_id in range(900)]
    weights = {"domain": {"x": 2}, "lang": {"en": 3}, "source": {"hot": 0.7}}

    def compute_sampling_hash(epoch: int, doc_id: int) -> int:
        digest = 42
        for value in (7, epoch, doc_id):
            digest = xxh64_intdigest(struct.pack("<q", value), digest)
        return digest

    budgets = collect_budgets(spark, rows, weights, 1.1, 3)
    expected = []
    assert sum(budgets.values()) == round(1.1 * sum(row[-1] for row in rows))
    for path, remaining_tokens in budgets.items():
        for epoch in count():
            for row in sorted(
                (row for row in rows if row[1:4] == path),
                key=lambda row: compute_sampling_hash(epoch, row[0]),
            ):
                if remaining_tokens > 0:
                    expected.append((row[0], epoch))
                    remaining_tokens -= row[-1]
            if remaining_tokens <= 0:
                break
    mixed_df = mix_sources(
        samples.create_df(spark, rows, SCHEMA), weights, 1.1, max_epochs=3, seed=7
    )
    samples.assert_no_python_or_cross_join(mixed_df)
    assert sorted(mixed_df.select("doc_id", "epoch").collect()) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_handles_edge_case_rows_and_empty_input(spark):
    input_rows = [
        (1, "x", "en", "b", None),
        (2, "x", "en", "b", 0),
        (None, None, None, None, 10**12),
    ]
    input_rows += [(3, "x", "en", "a", 10**12)] * 2
    documents_df = samples.with_conflicting_columns(
        samples.create_df(spark, input_rows, SCHEMA), "epoch", "path"
    )
    rows = collect_rows(mix_sources(documents_df, UNIFORM_WEIGHTS, 0.1))
    samples.assert_conflicting_columns_preserved(rows)
    assert Counter((row["doc_id"], row["epoch"]) for row in rows) == {
        (None, 0): 1,
        (3, 0): 2,
    }
    assert mix_sources(documents_df, {"domain": {}}).count() == len(input_rows)
    assert (
        collect_rows(mix_sources(samples.create_df(spark, [], SCHEMA), UNIFORM_WEIGHTS))
        == []
    )


def test_source_mixture_job_matches_domain_weights(spark, data_root):
    tokens_by_domain = Counter()
    for row in collect_rows(jobs.source_mixture(spark, str(data_root / "sf0.01"))):
        tokens_by_domain[row["domain"]] += row["n_tokens"]
    expected_shares = {"web": 0.5, "curated": 0.3, "community": 0.2}
    assert all(
        abs(tokens_by_domain[domain] / tokens_by_domain.total() - share) < 0.03
        for domain, share in expected_shares.items()
    )
