"""Compute term divergence between a language's sources, and their distinctive terms, in exact integer arithmetic.

A group is a (language, source) pair. It assigns each term in its language's vocabulary a smoothed probability,
scaled by `SCALE`. The chi-squared contribution of a probability p against a reference q is floor((p - q)^2 / q).

Within a group, a probability depends only on the term's count, or level. The divergence of two groups therefore
follows from their contingency table: the number of terms at each pair of levels. With one indicator column per
group and level, the Gram matrix (X^T X) of the term matrix holds all these tables. It is computed in blocks of
terms and bands of sources, so neither per-term source pairs nor zero counts are materialized as rows.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from halocline.functions.sql import aliased_columns
from halocline.llm.frames import TEXT
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.skew import salted_join
from halocline.operators.versions import top_per_key
from halocline.runtime import materialize

# A term is a run of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# UTF-8 byte translation table that lowercases term bytes and maps all others to a space.
_TERM_BYTES = bytes(
    code if re.match(TERM_PATTERN, chr(code)) else ord(" ") for code in range(256)
).lower()
_TEXT_CHUNK_BYTES = 8 << 20

SCALE = 1_000_000_000
GROUP_KEYS = ["lang", "source"]

# A task holds the counts for one tile: a shard of terms across two bands of sources.
SHARD_TERMS = 16_384
BAND_SOURCES = 32

# Block size for each matrix product. Its entries are term counts, so float32 represents them exactly.
_PRODUCT_TERMS = 2048
_PRODUCT_COLUMNS = 512
_TILE_KEYS = ["lang", "shard", "low_band", "high_band"]


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Compare each group with the other sources in its language and with the language as a whole.

    Output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Ranks start at 1 within
    each group and part, ordered by value descending, then item ascending.

    - Part 'pair': each other source in the language, with the divergence summed over all terms (0 if no terms).
    - Part 'term': the top ``top_terms`` terms that occur in the group and are overrepresented versus its language.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents. A null text,
    language or source is treated as empty, and groups with no terms are still included. Texts are not truncated,
    and duplicate rows count as separate documents. Other columns are ignored. Empty input gives an empty result.
    """
    labelled_df = docs.select(
        *aliased_columns(
            lang="coalesce(lang, '')", source="coalesce(source, '')", text=TEXT
        )
    )
    return audit_counts(
        count_terms(labelled_df, min_documents),
        labelled_df.select(GROUP_KEYS).distinct(),
        top_terms,
    )


def count_terms(labelled_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``count`` of each vocabulary ``term`` in each group where it occurs. Only A-Z are lowercased."""
    partial_counts_df = labelled_df.select(*GROUP_KEYS, "text").mapInArrow(
        _count_batches,
        "lang string, source string, term string, count long, documents long",
    )
    counts_df = partial_counts_df.groupBy(*GROUP_KEYS, "term").agg(
        *aliased_columns(count="sum(count)", documents="sum(documents)")
    )
    doc_freq_df = with_expressions(
        counts_df, documents="sum(documents) OVER (PARTITION BY lang, term)"
    )
    return doc_freq_df.filter(f"documents >= {min_documents:d}").drop("documents")


def audit_counts(
    counts_df: DataFrame, groups_df: DataFrame, top_terms: int
) -> DataFrame:
    """Compute the `audit_sources` result from the output of `count_terms` and the distinct groups."""
    term_window = "OVER (PARTITION BY lang, term)"
    counts_df = materialize(
        with_expressions(
            counts_df,
            lang_count=f"sum(count) {term_window}",
            leads=f"source = min(source) {term_window}",
        )
    )
    groups_df = _with_totals(groups_df, counts_df)
    counts_df = salted_join(counts_df.drop("leads"), groups_df, GROUP_KEYS, "term")

    probs_df = with_expressions(
        counts_df,
        p=_scaled_share("count", "total"),
        q=_scaled_share("lang_count", "lang_total"),
    ).filter("p > q")
    term_scores_df = probs_df.selectExpr(
        *GROUP_KEYS,
        "'term' AS part",
        "term AS item",
        "(p - q) * (p - q) DIV q AS value",
    )
    pairs_df = _pairwise_divergences(counts_df, groups_df).selectExpr(
        *GROUP_KEYS, "'pair' AS part", "item", "value"
    )
    ranked_pairs_df = with_expressions(
        pairs_df,
        rank="row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)",
    )
    return union_by_name(
        [
            ranked_pairs_df,
            top_per_key(
                term_scores_df, GROUP_KEYS, [desc("value"), "item"], top_terms, "rank"
            ),
        ]
    )


def joint_tables(
    indicator_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the co-occurring indicator column pairs and their term counts for each block of terms.

    ``indicator_ids[term, group]`` is the indicator column for the term's level in that group. Blocks with too
    many levels are repeatedly halved, which only affects the few high-frequency terms.
    """
    pending = [
        indicator_ids[start : start + _PRODUCT_TERMS]
        for start in range(0, len(indicator_ids), _PRODUCT_TERMS)
    ]
    while pending:
        block = pending.pop()
        unique_ids, local_indices = np.unique(block, return_inverse=True)
        if len(unique_ids) > _PRODUCT_COLUMNS and len(block) > 1:
            pending += np.array_split(block, 2)
            continue
        indicators = np.zeros((len(block), len(unique_ids)), np.float32)
        np.put_along_axis(indicators, local_indices.reshape(block.shape), 1, axis=1)
        joint_counts = indicators.T @ indicators
        left, right = np.nonzero(joint_counts)
        yield unique_ids[left], unique_ids[right], joint_counts[left, right].astype(
            np.int64
        )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _TEXT_CHUNK_BYTES
        )
        for start, length in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            yield _count_chunk_terms(batch.slice(start, length))


def _count_chunk_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term and document frequencies per group with a single sort on (group, term, document)."""
    normalized = pa.array(
        [
            text.translate(_TERM_BYTES)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
    )
    token_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    terms = token_lists.flatten().dictionary_encode()
    doc_indices = token_lists.value_parent_indices().to_numpy()
    lang_ids, source_ids = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP_KEYS
    )
    _, group_first_rows, doc_group_ids = np.unique(
        lang_ids * len(batch) + source_ids, return_index=True, return_inverse=True
    )

    occurrence_keys = np.sort(
        (doc_group_ids[doc_indices] * len(terms.dictionary) + terms.indices.to_numpy())
        * len(batch)
        + doc_indices
    )
    group_term_keys = occurrence_keys // len(batch)
    run_starts = np.flatnonzero(np.diff(group_term_keys, prepend=-1))
    group_ids, term_ids = np.divmod(group_term_keys[run_starts], len(terms.dictionary))
    counts = pa.record_batch(
        {
            **{
                name: batch[name].take(group_first_rows[group_ids])
                for name in GROUP_KEYS
            },
            "term": terms.dictionary.take(term_ids),
            "count": np.diff(run_starts, append=len(occurrence_keys)),
            "documents": np.add.reduceat(
                np.diff(occurrence_keys, prepend=-1) > 0, run_starts, dtype=np.int64
            ),
        }
    )
    return counts.filter(pc.not_equal(counts["term"], ""))


def _with_totals(groups_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add each group's ``total`` count and its language's ``lang_total``, ``vocabulary`` and ``sources``."""
    combined_df = union_by_name(
        [
            counts_df.selectExpr(*GROUP_KEYS, "count", "leads"),
            with_expressions(groups_df, count="0L"),
        ]
    )
    totals_df = materialize(
        combined_df.groupBy(GROUP_KEYS).agg(
            *aliased_columns(total="sum(count)", terms_led="count_if(leads)")
        )
    )
    lang_aggs = aliased_columns(
        lang_total="sum(total)", vocabulary="sum(terms_led)", sources="count(*)"
    )
    return materialize(
        totals_df.drop("terms_led").join(
            totals_df.groupBy("lang").agg(*lang_aggs), "lang"
        )
    )


def _scaled_share(count: str, total: str) -> str:
    """Return the scaled, smoothed probability, using decimals where the scaled count would overflow a bigint."""
    bigint_expr, decimal_expr = (
        f"({operand} + 1) * {SCALE}L DIV ({total} + vocabulary)"
        for operand in (count, f"{count}::DEC(20)")
    )
    return f"1 + if({count} < {2**63 // SCALE - 1}, {bigint_expr}, {decimal_expr})"


def _pairwise_divergences(counts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    num_shards = f"greatest(ceil(vocabulary / {SHARD_TERMS}), 1)"
    num_bands = f"ceil(sources / {BAND_SOURCES})"

    def group_by_tile(df: DataFrame, shard_expr: str, *columns: str):
        banded_df = with_expressions(
            with_expressions(df, shard=shard_expr),
            band=f"pmod(xxhash64(source), {num_bands})",
        )
        replicated_df = with_expressions(
            banded_df, other=f"explode(sequence(0, {num_bands} - 1))"
        )
        tiled_df = with_expressions(
            replicated_df,
            low_band="least(band, other)",
            high_band="greatest(band, other)",
        )
        # Both sides of the cogroup share lineage; re-alias the columns to avoid ambiguous references.
        return (
            tiled_df.select(*_TILE_KEYS, *columns)
            .toDF(*_TILE_KEYS, *columns)
            .groupBy(_TILE_KEYS)
        )

    counts_by_tile = group_by_tile(
        counts_df, f"pmod(xxhash64(term), {num_shards})", "source", "term", "count"
    )
    sources_by_tile = group_by_tile(
        groups_df,
        f"explode(sequence(0, {num_shards} - 1))",
        "source",
        "band",
        "total",
        "vocabulary",
    )
    schema = "lang string, source string, item string, vocabulary long, terms long, value long, absent_price long"
    # Terms absent from both bands reach none of their tiles, so add their zero-count contribution here.
    divergence_expr = "sum(value) + (max(vocabulary) - sum(terms)) * max(absent_price)"
    return (
        counts_by_tile.cogroup(sources_by_tile)
        .applyInArrow(_compute_tile_divergence, schema)
        .groupBy(*GROUP_KEYS, "item")
        .agg(*aliased_columns(value=divergence_expr))
    )


def _compute_tile_divergence(
    key: tuple, entries: pa.Table, roster: pa.Table
) -> pa.Table:
    """Compute one shard's partial divergence for this tile's source pairs. Each pair belongs to one tile per shard."""
    sources = roster["source"].combine_chunks()
    terms = entries["term"].unique()
    counts = np.zeros((len(terms), len(sources)), np.int64)
    cell_indices = (
        pc.index_in(entries["term"], terms).to_numpy(),
        pc.index_in(entries["source"], sources).to_numpy(),
    )
    counts[cell_indices] = entries["count"].to_numpy()
    # Sort by frequency so that terms in the same block share most of their levels.
    counts = counts[np.argsort(counts.max(axis=1))]

    indicator_ids, probs, source_indices = np.empty_like(counts), [], []
    for source_idx, group_stats in enumerate(
        roster.select(["total", "vocabulary"]).to_pylist()
    ):
        levels = np.union1d([0], counts[:, source_idx])
        indicator_ids[:, source_idx] = len(probs) + np.searchsorted(
            levels, counts[:, source_idx]
        )
        probs += [
            1 + SCALE * (level + 1) // max(1, sum(group_stats.values()))
            for level in levels.tolist()
        ]
        source_indices += [source_idx] * len(levels)
    probs, source_indices = np.array(probs), np.array(source_indices)

    def compute_chi_squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (probs[left] - probs[right]) ** 2 // probs[right]

    divergences = np.zeros((len(sources), len(sources)), np.int64)
    for left, right, joint_counts in joint_tables(indicator_ids):
        np.add.at(
            divergences,
            (source_indices[left], source_indices[right]),
            joint_counts * compute_chi_squared(left, right),
        )

    *_, low_band, high_band = key
    pairing_labels = (
        np.arange(len(sources)) if low_band == high_band else roster["band"].to_numpy()
    )
    left, right = np.nonzero(pairing_labels[:, None] != pairing_labels)
    return pa.table(
        {
            **{
                name: roster[name].take(left)
                for name in ("lang", "source", "vocabulary")
            },
            "item": sources.take(right),
            "terms": np.full(len(left), len(terms)),
            "value": divergences[left, right],
            "absent_price": compute_chi_squared(
                np.searchsorted(source_indices, left),
                np.searchsorted(source_indices, right),
            ),
        }
    )
