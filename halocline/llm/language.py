"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. It is assigned the language
of the centroid with the highest cosine similarity, and rejected if that similarity is too low for its length.
"""

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halocline.functions.sql import literal, aliased_columns
from halocline.llm.frames import TEXT, pack_columns, unpack_columns
from halocline.llm.workers import (
    apply_elementwise,
    broadcast_cached_model,
    release_freed_memory,
)
from halocline.operators.columns import with_expressions
from halocline.runtime import collect_bounded, scratch

UNDETERMINED = "und"

LONGEST_NGRAM = 4
FEATURE_BITS = 16
CENTROIDS_PER_LANGUAGE = 4
MAX_EXAMPLES = 6000
MAX_LANGUAGES = 1000

# Reject a text if its cosine similarity is below this fraction of the expected value for its language and length.
TOLERANCE = 0.3

MIN_EXAMPLES_PER_CENTROID = 25
CLUSTERING_ROUNDS = 5

_SPACE = ord(" ")
_MULTIPLIER = np.uint32(2654435761)

SparseVector = tuple[np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """IDF weights, centroids as matrix columns, and each centroid's language and `_estimate_half_saturation` value."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    half_sizes: list[float]


def fit_languages(
    labelled: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    max_examples: int = MAX_EXAMPLES,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``max_examples`` rows, split evenly across languages.

    Sampling is based on a hash of the text, so it is independent of row order and deduplicates texts.
    Rows with no language or no letters are ignored. Each language is clustered in its own task, and only
    the feature weights and centroids are collected to the driver.
    The model is broadcast at 256 kB per centroid, so more than ``max_languages`` distinct labels raise an error.
    """
    spark = labelled.sparkSession
    get_letter_table = broadcast_cached_model(spark, _letter_table)
    ngrams = apply_elementwise(
        "text",
        lambda text: _ngram_counts(text, get_letter_table()),
        "features array<int>, counts array<int>",
    )
    with scratch(spark) as cache:
        sampled_texts = _sample_per_language(labelled, max_examples, max_languages)
        sample = cache(
            sampled_texts.withColumn("text", ngrams).select("lang", "draw", "text.*")
        )
        idf = _compute_idf(sample)

        def fit_centroids(examples: pa.Table) -> pa.Table:
            ordered = examples.sort_by("draw")
            vectors = [
                _tfidf_vector(*row, idf)
                for row in zip(*(ordered[n].to_numpy() for n in ("features", "counts")))
            ]
            n_clusters = min(
                centroids_per_language, 1 + len(vectors) // MIN_EXAMPLES_PER_CENTROID
            )
            sums, assignments = _spherical_kmeans(vectors, n_clusters)
            unit_vectors = (sums / np.linalg.norm(sums, axis=0)).T
            half_saturation = _estimate_half_saturation(vectors, sums, assignments)
            centroids = [[vector.tobytes() for vector in unit_vectors]]
            release_freed_memory()
            return pa.table(
                {
                    "lang": examples["lang"][:1],
                    "half_size": [half_saturation],
                    "units": centroids,
                }
            )

        fitted = sample.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, half_size double, units array<binary>"
        )
        rows = sorted(
            fitted.selectExpr("lang", "half_size", "explode(units) AS unit").collect()
        )
    centroids = np.frombuffer(b"".join(row.unit for row in rows), np.float32).reshape(
        len(rows), len(idf)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        [row.lang for row in rows],
        [row.half_size for row in rows],
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity as ``score``, and a ``rejected`` flag for low-similarity texts.

    Predictions use only ``text``, which is never truncated. Text that is null or has no letters is
    `UNDETERMINED`, scores 0 and is rejected. A model with no languages also returns `UNDETERMINED` for
    all other texts, but does not reject them. Ties are broken by language name in ascending order.
    All rows, including duplicates, and all other columns are preserved. Empty input produces empty output.
    """
    spark = documents.sparkSession
    get_model = broadcast_cached_model(spark, LanguageModel, *model)
    get_letter_table = broadcast_cached_model(spark, _letter_table)

    def predict(text: str) -> tuple[str, float, bool]:
        idf, centroids, languages, half_saturations = get_model()
        has_letter = any(map(str.isalpha, text))
        if not languages or not has_letter:
            return UNDETERMINED, 0.0, not has_letter
        features, weights = _tfidf_vector(*_ngram_counts(text, get_letter_table()), idf)
        similarities = weights @ centroids.take(features, axis=0)
        best = similarities.argmax()
        expected = np.sqrt(len(features) / (len(features) + half_saturations[best]))
        return (
            languages[best],
            min(float(similarities[best]), 1.0),
            bool(similarities[best] < tolerance * expected),
        )

    prediction = apply_elementwise(
        "text", predict, "lang string, score double, rejected boolean"
    )
    scored = pack_columns(documents, text=TEXT).select(
        "box", prediction.alias("verdict")
    )
    return unpack_columns(
        scored,
        lang_pred="verdict.lang",
        score="verdict.score",
        rejected="verdict.rejected",
    )


def _sample_per_language(
    labelled: DataFrame, max_examples: int, max_languages: int
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language. Prefiltering by hash keeps the shuffle small."""
    valid = labelled.selectExpr("string(lang) AS lang", f"{TEXT} AS text").filter(
        f"lang IS NOT NULL AND text RLIKE {literal(r'\p{L}')}"
    )
    hashed = with_expressions(
        valid, draw="shiftrightunsigned(xxhash64(text), 11) / pow(2, 53)"
    )
    distinct_counts = hashed.groupBy("lang").agg(
        *aliased_columns(texts="approx_count_distinct(draw)")
    )
    counts_by_lang = dict(collect_bounded(distinct_counts, max_languages, "languages"))
    quota = max(1, max_examples // max(1, len(counts_by_lang)))
    rates = ", ".join(
        f"{literal(lang)}, {literal((1.2 * quota + 20) / count)}"
        for lang, count in counts_by_lang.items()
    )
    candidates = hashed.filter(
        f"draw < map({rates})[lang]" if rates else "false"
    ).dropDuplicates(["lang", "draw"])
    return with_expressions(
        candidates, place="row_number() OVER (PARTITION BY lang ORDER BY draw)"
    ).filter(f"place <= {quota}")


def _compute_idf(sample: DataFrame) -> np.ndarray:
    feature_counts = (
        sample.selectExpr("explode(features) AS feature")
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_frequency = np.zeros(1 << FEATURE_BITS)
    doc_frequency[feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    return (np.log((1 + sample.count()) / (1 + doc_frequency)) + 1).astype(np.float32)


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for char in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(char)[0] in "LM":
            table[ord(char)] = ord(char.lower()[0])
    return table


def _ngram_counts(text: str, letter_table: np.ndarray) -> SparseVector:
    """Count hashed character n-grams after normalizing the text to runs of letters surrounded by single spaces."""
    codes = letter_table.take(np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32))
    is_letter = codes != _SPACE
    codes = codes[is_letter | np.append(True, is_letter[:-1])]
    rolling_hash = codes * _MULTIPLIER
    hashes = [rolling_hash[codes != _SPACE]]
    for offset in range(1, LONGEST_NGRAM):
        rolling_hash = (rolling_hash[:-1] + codes[offset:]) * _MULTIPLIER
        hashes.append(rolling_hash)
    features, counts = np.unique(
        np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True
    )
    return features.astype(np.int32), counts.astype(np.int32)


def _tfidf_vector(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> SparseVector:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _spherical_kmeans(
    vectors: Sequence[SparseVector], n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the sums of non-empty clusters as columns, plus the cluster assignments.

    Clusters are initialized by distinct n-gram count, since texts in the same language vary most by length.
    """
    assignments = (
        np.argsort(
            np.argsort([len(features) for features, _ in vectors], kind="stable")
        )
        * n_clusters
        // len(vectors)
    )
    sums = _cluster_sums(vectors, assignments)
    for _ in range(CLUSTERING_ROUNDS):
        centroids = sums / np.linalg.norm(sums, axis=0)
        nearest = [
            (weights @ centroids.take(features, axis=0)).argmax()
            for features, weights in vectors
        ]
        assignments = np.unique(nearest, return_inverse=True)[1]
        sums = _cluster_sums(vectors, assignments)
    return sums, assignments


def _cluster_sums(
    vectors: Sequence[SparseVector], assignments: np.ndarray
) -> np.ndarray:
    sums = np.zeros((assignments.max() + 1, 1 << FEATURE_BITS), np.float32)
    for (features, weights), cluster in zip(vectors, assignments):
        np.add.at(sums[cluster], features, weights)
    return np.ascontiguousarray(sums.T)


def _estimate_half_saturation(
    vectors: Sequence[SparseVector], sums: np.ndarray, assignments: np.ndarray
) -> float:
    """Estimate ``h`` such that a text with ``m`` distinct n-grams has a typical squared cosine of ``m / (m + h)``.

    Uses leave-one-out centroids, since including an example in its own centroid would inflate its similarity.
    """
    dots = np.array(
        [
            weights @ sums[features, cluster]
            for (features, weights), cluster in zip(vectors, assignments)
        ]
    )
    loo_squared_norms = (
        np.square(sums, dtype=float).sum(axis=0)[assignments] - 2 * dots + 1
    )
    cos_squared = np.clip(
        np.square(dots - 1) / np.maximum(loo_squared_norms, 1), 1e-9, 1
    )
    return float(
        np.median(
            np.array([len(features) for features, _ in vectors])
            * (1 - cos_squared)
            / cos_squared
        )
    )
