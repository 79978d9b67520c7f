import math
import zlib
from collections import Counter

import numpy as np
import pytest

from halocline.llm import jobs
from halocline.llm.language import fit_languages, identify_languages
from tests.llm import samples
from tests.support.compare import read_rows, collect_rows

SCHEMA = "doc_id long, text string, lang string"

# Two synthetic languages; the second is written in two scripts.
SYLLABLES = [
    ("aa", "ka lo mi ne su ta ri vo"),
    ("bb", "brz gyu phth wex quj zs"),
    ("bb", "ко ла ми не су жд"),
]


def make_labelled_rows(seeds: range) -> list[tuple]:
    return [
        (
            n,
            samples.generate_text(n, 5 + n % 90, SYLLABLES[n % 3][1]),
            SYLLABLES[n % 3][0],
        )
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(-1, None, "aa"), (-2, "123", "cc"), (-3, "unlabelled", None)]
    return fit_languages(
        samples.create_df(spark, make_labelled_rows(range(240)) + invalid_rows, SCHEMA)
    )


def test_identifies_language_of_unseen_texts_in_either_script(spark, model):
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1
    rows = collect_rows(
        identify_languages(
            samples.create_df(spark, make_labelled_rows(range(1000, 1090)), SCHEMA),
            model,
        )
    )
    assert all(
        row["lang_pred"] == row["lang"]
        and not row["rejected"]
        and 0 < row["score"] <= 1
        for row in rows
    )


def reference_ngram_counts(text: str) -> Counter:
    """Count hashed character n-grams of length 1 to 4, padding each run of letters with spaces."""
    padded = f" {' '.join(''.join(c.lower() if c.isalpha() else ' ' for c in text).split())} "
    counts = Counter()
    for ngram in (
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    ):
        hashed = (
            sum(
                ord(c) * 2654435761 ** (len(ngram) - index)
                for index, c in enumerate(ngram)
            )
            % 2**32
        )
        counts[hashed >> 16] += ngram != " "
    return +counts


def unit(weights: dict) -> dict:
    norm = math.hypot(*weights.values())
    return {feature: weight / norm for feature, weight in weights.items()}


@pytest.mark.parametrize("centroids_per_language", [1, 4])
def test_weights_centroids_and_cosine_scores_match_reference_tf_idf(
    spark, centroids_per_language
):
    examples = make_labelled_rows(range(150))
    fitted = fit_languages(
        samples.create_df(spark, examples, SCHEMA), centroids_per_language
    )
    doc_freq = Counter(
        feature for _, text, _ in examples for feature in reference_ngram_counts(text)
    )

    def vectorize(text: str) -> dict:
        counts = reference_ngram_counts(text).items()
        return unit(
            {
                feature: (1 + math.log(n))
                * (1 + math.log(151 / (1 + doc_freq[feature])))
                for feature, n in counts
            }
        )

    def cosine_similarity(weights: dict, centroid) -> float:
        return sum(weight * centroid[feature] for feature, weight in weights.items())

    # At convergence, each centroid is the normalized mean of the examples nearest to it.
    sums = [Counter() for _ in fitted.languages]
    for _, text, lang in examples:
        weights, centroid_indices = vectorize(text), [
            index for index, name in enumerate(fitted.languages) if name == lang
        ]
        sums[
            max(
                centroid_indices,
                key=lambda index: cosine_similarity(
                    weights, fitted.centroids[:, index]
                ),
            )
        ].update(weights)
    centroids = [
        (Counter(unit(total)), lang) for total, lang in zip(sums, fitted.languages)
    ]

    test_rows = [*make_labelled_rows(range(1000, 1030)), (1, "KA-lo, 42 brz! ко", None)]
    for row in collect_rows(
        identify_languages(samples.create_df(spark, test_rows, SCHEMA), fitted)
    ):
        score, lang = max(
            (cosine_similarity(vectorize(row["text"]), centroid), lang)
            for centroid, lang in centroids
        )
        assert (row["lang_pred"], row["score"]) == (
            lang,
            pytest.approx(score, abs=1e-4),
        )


def test_max_languages_is_configurable(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(
            samples.create_df(spark, make_labelled_rows(range(6)), SCHEMA),
            max_languages=1,
        )


def test_rejects_unknown_language(spark, model):
    unknown_text = samples.generate_text(1, 80, "αλ φα βη τα γμ δε")
    (row,) = collect_rows(
        identify_languages(samples.create_df(spark, [(1, unknown_text)]), model)
    )
    assert row["rejected"] and row["lang_pred"] in model.languages


def test_prediction_uses_full_text(spark, model):
    text = (
        samples.generate_text(1, 3000, "ka")
        + " "
        + samples.generate_text(2, 30_000, SYLLABLES[1][1])
    )
    assert (
        identify_languages(samples.create_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_handles_edge_case_rows(spark, model):
    input_rows = samples.make_edge_case_rows("12 + 34 = 46!", "x")
    rows = collect_rows(
        identify_languages(
            samples.with_conflicting_columns(
                samples.create_df(spark, input_rows), "score"
            ),
            model,
        )
    )
    samples.assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(input_rows)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in model.languages and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_training_sample_ignores_row_order_and_duplicates(spark):
    rows = make_labelled_rows(range(300))
    baseline_model = fit_languages(
        samples.create_df(spark, rows, SCHEMA), max_examples=40
    )
    reordered_model = fit_languages(
        samples.create_df(spark, rows[::-1] + rows[:1] * 500, SCHEMA), max_examples=40
    )
    assert np.array_equal(baseline_model.centroids, reordered_model.centroids)
    assert baseline_model.idf.max() == pytest.approx(np.log(41) + 1)


def test_breaks_ties_alphabetically_by_language(spark):
    documents = samples.create_df(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")], SCHEMA
    )
    assert {
        row.lang_pred
        for row in identify_languages(documents, fit_languages(documents)).collect()
    } == {"xx"}


def test_handles_empty_training_set(spark):
    empty_df = samples.create_df(spark, [], SCHEMA)
    model = fit_languages(empty_df)
    assert collect_rows(identify_languages(empty_df, model)) == []
    predictions = identify_languages(
        samples.create_df(spark, [(1, "words"), (2, "123")]), model
    )
    assert sorted(predictions.collect()) == [
        (1, "words", "und", 0, False),
        (2, "123", "und", 0, True),
    ]


def test_held_out_accuracy_on_sample_data(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(dataset_dir, "documents")
    }
    rows = collect_rows(jobs.predicted_languages(spark, dataset_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.005
