"""Check that divergence computed from joint tables of frequency levels matches a term-by-term reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from halocline.llm import jobs
from halocline.llm.divergence import audit_counts, audit_sources, joint_tables
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import query_duckdb, assert_same_rows

SCHEMA = "lang string, source string, text string"


def reference_term_counts(documents: list[tuple]) -> dict[str, dict[str, Counter]]:
    """Count terms per language and source, keeping those that appear in at least three documents of the language."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = Counter()
    for lang, source, text in documents:
        terms = [
            term.decode()
            for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        ]
        counts[lang or ""][source or ""].update(terms)
        doc_freq.update((lang or "", term) for term in set(terms))
    return {
        lang: {
            name: Counter(
                {t: n for t, n in term_counts.items() if doc_freq[lang, t] >= 3}
            )
            for name, term_counts in sources.items()
        }
        for lang, sources in counts.items()
    }


def reference_divergence(
    counts: dict[str, dict[str, Counter]], top_terms: int
) -> list[tuple]:
    rows = []
    for lang, sources in counts.items():
        lang_counts = sum(sources.values(), Counter())
        distributions = {
            name: {
                term: 1
                + 10**9
                * (term_counts[term] + 1)
                // (term_counts.total() + len(lang_counts))
                for term in lang_counts
            }
            for name, term_counts in [*sources.items(), (None, lang_counts)]
        }
        for source, term_counts in sources.items():
            p = distributions[source]
            contributions = {
                name: {
                    term: (p[term] - q[term]) ** 2 // q[term] for term in lang_counts
                }
                for name, q in distributions.items()
            }
            pair_scores = {
                other: sum(contributions[other].values())
                for other in sources
                if other != source
            }
            term_scores = {
                term: contributions[None][term]
                for term in term_counts
                if p[term] > distributions[None][term]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                rows += [
                    (lang, source, part, item, value, rank)
                    for rank, (item, value) in enumerate(ranked, start=1)
                ]
    return sorted(rows)


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["a", "B", "c", "d", "e", "～", "😀", "", None]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(sources), generate_text(seed, 150))
        for seed in range(90)
    ]
    rows += [
        ("en", source, text)
        for source in ("a", "odd", "odd")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        ("en", "silent", "12 34"),
        ("few", "a", "too rare"),
        ("few", "b", None),
        ("alone", "a", "x"),
    ]
    return rows + [("ties", "a", "～ 😀 Z b")] * 3 + [("ties", "b", "q")] * 3


@pytest.mark.parametrize("in_many_tiles", [False, True])
def test_handles_edge_case_texts_null_labels_ties_and_groups_without_terms(
    spark, in_many_tiles, monkeypatch, request
):
    if in_many_tiles:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("halocline.llm.divergence.SHARD_TERMS", 500)
        monkeypatch.setattr("halocline.llm.divergence.BAND_SOURCES", 3)
    documents = with_conflicting_columns(
        create_df(spark, make_corpus(), SCHEMA), "term", "value", "rank", "total"
    )
    actual = sorted(map(tuple, audit_sources(documents, top_terms=25).collect()))
    assert actual == reference_divergence(
        reference_term_counts(make_corpus()), top_terms=25
    )
    assert ("few", "a", "pair", "b", 0, 1) in actual


def test_scaled_counts_do_not_overflow_bigint(spark):
    counts = {
        "a": Counter(the=7 * 10**12, sea=9_223_372_035, ice=1),
        "b": Counter(the=10**11, sea=9_223_372_036),
    }
    rows = [
        ("en", source, term, count)
        for source, term_counts in counts.items()
        for term, count in term_counts.items()
    ]
    counts_df = create_df(
        spark, rows, "lang string, source string, term string, count long"
    )
    actual = audit_counts(
        counts_df, counts_df.select("lang", "source").distinct(), top_terms=5
    )
    assert sorted(map(tuple, actual.collect())) == reference_divergence(
        {"en": counts}, top_terms=5
    )


def test_blocked_products_sum_to_full_joint_tables():
    rng = np.random.default_rng(1)
    columns = rng.zipf(1.3, size=(5000, 4)) % 700 + 700 * np.arange(4)
    actual = Counter()
    for left, right, joint_counts in joint_tables(columns):
        actual.update(
            dict(zip(zip(left.tolist(), right.tolist()), joint_counts.tolist()))
        )
    assert actual == Counter(
        (left, right) for term in columns.tolist() for left in term for right in term
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_df(spark, [], SCHEMA)).isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    actual = jobs.source_divergence(spark, small_dir)
    assert actual.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(
        actual, query_duckdb(small_dir, jobs.SOURCE_DIVERGENCE_SQL).to_pylist()
    )
