import math
import re
from collections import Counter

import numpy as np
import pytest

from halocline.llm import jobs
from halocline.llm.decision_list import (
    Condition,
    _grow_rule,
    describe,
    first_match,
    learn_rules,
)
from halocline.llm.quality import (
    apply_quality_rules,
    fit_quality_rules,
    text_statistics,
)
from halocline.runtime import materialize
from tests.llm import samples
from tests.support.compare import read_rows, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(text: str | None) -> dict:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:index] for index, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_edge_case_statistics_match_brute_force(spark):
    repeated_text = samples.generate_text(4, 12)
    text_at_threshold = (
        f"{repeated_text} {samples.generate_text(5, 56)} {repeated_text}"
    )
    input_rows = samples.make_edge_case_rows(
        "a " * 8, "a " * 9, "x\r\nx\n \n \nx\n\u00a0\n\u00a0", text_at_threshold
    )
    documents_df = samples.with_conflicting_columns(
        samples.create_df(spark, input_rows), "n_words", "kept", "symbol_share"
    )
    rows = collect_rows(apply_quality_rules(text_statistics(documents_df), []))
    samples.assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(input_rows)
    for row in rows:
        assert reference_quality_counts(row["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"]) and row["symbol_share"] == "mine"


def test_rules_are_recovered_from_noisy_labels_and_run_in_spark(spark):
    rng = np.random.default_rng(1)
    train_features, test_features = (
        {name: rng.random(3000) for name in ("a", "b", "c", "noise")} for _ in range(2)
    )

    def compute_true_labels(features: dict) -> np.ndarray:
        return (features["a"] > 0.85) | (features["b"] <= 0.3) & (features["c"] > 0.6)

    rules = learn_rules(
        train_features, compute_true_labels(train_features) ^ (rng.random(3000) < 0.03)
    )
    assert {frozenset(condition.feature for condition in rule) for rule in rules} >= {
        frozenset("a"),
        frozenset("bc"),
    }
    test_df = samples.create_df(
        spark,
        zip(range(3000), *test_features.values()),
        "n int, a double, b double, c double, noise double",
    )
    matched_rules = [
        rule
        for _, rule in sorted(test_df.selectExpr("n", first_match(rules)).collect())
    ]
    assert (
        np.mean(
            np.array([rule is not None for rule in matched_rules])
            == compute_true_labels(test_features)
        )
        > 0.98
    )
    rule_masks = [
        np.logical_and.reduce([condition.holds(test_features) for condition in rule])
        for rule in rules
    ]
    assert matched_rules == [
        next((describe(rule) for rule, mask in zip(rules, rule_masks) if mask[n]), None)
        for n in range(3000)
    ]


def test_constant_feature_or_single_class_yields_no_rules():
    assert learn_rules({"a": np.ones(90)}, np.arange(90) % 2 == 0) == []
    assert learn_rules({"a": np.arange(90.0)}, np.ones(90, bool)) == []


def test_handles_unusable_labels_and_empty_input(spark):
    stats_df = text_statistics(
        samples.create_df(spark, samples.make_edge_case_rows()[:10])
    )
    assert (
        fit_quality_rules(
            stats_df,
            samples.create_df(
                spark, [(8, None), (None, 0), (9, 0), (9, 1)], LABEL_SCHEMA
            ),
        )
        == []
    )
    empty_df = text_statistics(samples.create_df(spark, []))
    assert (
        collect_rows(
            apply_quality_rules(
                empty_df,
                fit_quality_rules(empty_df, samples.create_df(spark, [], LABEL_SCHEMA)),
            )
        )
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    stats_df = materialize(
        text_statistics(jobs.read_table(spark, data_dir, "documents"))
    )
    labels_df = jobs.read_table(spark, data_dir, "labels")
    predictions_df = apply_quality_rules(
        stats_df, fit_quality_rules(stats_df, labels_df.filter("doc_id % 2 = 0"), 150)
    )
    held_out = collect_rows(
        predictions_df.filter("doc_id % 2 = 1 AND NOT base_failed").join(
            labels_df, "doc_id"
        )
    )
    assert np.mean([row["kept"] for row in held_out if row["quality"] == 1]) > 0.98
    assert np.mean([row["kept"] for row in held_out if row["quality"] == 0]) < 0.15


def test_quality_verdicts_job_matches_reference(spark, small_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_verdicts(spark, small_dir))
    }
    for document in read_rows(small_dir, "documents"):
        assert (
            reference_quality_counts(document["text"]).items()
            <= results_by_id.pop(document["doc_id"]).items()
        )
    assert not results_by_id


@pytest.mark.parametrize("seed", range(40))
def test_grow_rule_selects_highest_gain_split_at_each_step(seed):
    rng = np.random.default_rng(seed)
    features = {
        name: rng.integers(0, 9, 60) * scale
        for name, scale in {"a": 1.0, "b": 0.25, "c": -3.0}.items()
    }
    is_target = (features["a"] > 3) & (features["b"] < 1.5) ^ (rng.random(60) < 0.15)

    def compute_gain(mask: np.ndarray, condition: Condition) -> float:
        matched_labels = is_target[mask & condition.holds(features)]
        return (
            matched_labels.sum()
            * math.log2(matched_labels.mean() / is_target[mask].mean())
            if matched_labels.any()
            else 0.0
        )

    candidate_splits = [
        Condition(name, above, value)
        for name in features
        for value in features[name]
        for above in (True, False)
    ]
    rule, covered_mask = _grow_rule(features, is_target, np.ones(60, bool)), np.ones(
        60, bool
    )
    assert rule
    for condition in rule:
        assert compute_gain(covered_mask, condition) == pytest.approx(
            max(compute_gain(covered_mask, split) for split in candidate_splits)
        )
        covered_mask = covered_mask & condition.holds(features)
