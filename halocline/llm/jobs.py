"""Jobs that run each operator on a directory of ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import aliased_columns
from halocline.llm import recipe
from halocline.llm.divergence import TERM_PATTERN, audit_sources
from halocline.llm.language import fit_languages, identify_languages
from halocline.llm.main_text import extract_main_text
from halocline.llm.manifest import build_manifest
from halocline.llm.mixing import Weights, mix_sources
from halocline.llm.packing import pack_pieces
from halocline.llm.quality import (
    apply_quality_rules,
    fit_quality_rules,
    text_statistics,
)
from halocline.llm.secret_scan import (
    SECRET_KINDS,
    RANDOM_KIND,
    SECRET_PATTERNS,
    find_secrets,
)
from halocline.llm.simhash import near_duplicates
from halocline.llm.sketches import sketch_documents
from halocline.llm.threshold_search import quantize, top_inner_products
from halocline.llm.token_counts import count_tokens, read_vocabulary
from halocline.llm.token_pieces import token_pieces
from halocline.llm.url_filter import apply_url_rules
from halocline.runtime import materialize, create_local_dataframe, repartition_if_small

# DuckDB reference query for `url_verdicts`. Checks every rule against every URL.
URL_VERDICTS_SQL = f"""
WITH rules(host, path, action) AS (VALUES {", ".join(map(str, recipe.URL_RULES))}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
),
urls AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        part.path AS path
    FROM parts
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(action, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

# DuckDB reference query for `nearest_by_inner_product`. Scores every query vector against every row.
NEAREST_BY_INNER_PRODUCT_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id != q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

# DuckDB reference query for `source_divergence`. Scores every term for every pair of sources.
SOURCE_DIVERGENCE_SQL = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS MATERIALIZED (SELECT doc, lang, source, unnest(regexp_extract_all(text, '{TERM_PATTERN}')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1)::HUGEINT // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept
),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, q, count(doc) AS n
    FROM sources JOIN lang_shares USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 1)::HUGEINT // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts
),
pair_sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source != b.source)
    LEFT JOIN pair_sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_small(df, df.columns[:1])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and offsets of secrets in each document without exposing their values."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = {
        kind: f"bigint(size(filter(secrets, span -> span.kind = '{kind}')))"
        for kind in SECRET_KINDS
    }
    pattern_spans = format_spans(
        f"filter(secrets, span -> span.kind != '{RANDOM_KIND}')"
    )
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *aliased_columns(**{f"n_{kind}": counts[kind] for kind in SECRET_PATTERNS}),
        *aliased_columns(
            base_sha256=f"sha2({pattern_spans}, 256)",
            spans=format_spans("secrets"),
            n_random=counts[RANDOM_KIND],
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on 75% of the documents and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_languages(documents.filter(f"NOT {recipe.HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{recipe.HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram vocabulary."""
    vocabulary = read_vocabulary(
        recipe.tokenizer_path(recipe.VOCABULARY_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[tuple] = recipe.URL_RULES
) -> DataFrame:
    """Allow or block each page by its URL."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        urls,
        create_local_dataframe(spark, rules, "host string, path string, action string"),
    ).drop("url")


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Weights = recipe.MIX_WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Select documents and their repeat counts to match the target domain, language and source weights."""
    documents = recipe.with_mixing_columns(read_table(spark, data_dir, "documents"))
    doc_sizes = materialize(documents.select("doc_id", *weights, "n_tokens"))
    return mix_sources(doc_sizes, weights, budget_share, max_epochs, seed)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id", "printf('%016x', fingerprint) AS fingerprint", "component_id"
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document for estimating pairwise overlap."""
    return sketch_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "sketch"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics, fit quality rules on the labelled documents, and flag which documents to keep."""
    documents_with_stats = text_statistics(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    statistics = materialize(documents_with_stats.drop("text"))
    rules = fit_quality_rules(
        statistics, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document chunk to a training sequence, replacing its token ids with a checksum."""
    tokenizer_file = recipe.tokenizer_path(recipe.TOKENIZER_FILE, tokenizer_dir)
    pieces = token_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_file,
        recipe.END_ID,
        by_word=True,
    )
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_by_inner_product(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run an exact top-k search over all quantized vectors for each one whose id is a multiple of ``query_every``."""
    vectors = quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_inner_products(
        vectors.filter(f"vec_id % {query_every:d} = 0"), vectors, k
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the documents into a Merkle tree for later auditing."""
    return build_manifest(read_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the most divergent other sources and the most overrepresented terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))
