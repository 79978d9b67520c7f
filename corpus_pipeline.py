"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, including extra columns with any name. Every stage processes
full texts of any length, accepts nulls in any column and returns an empty result for empty input.
Duplicate rows get no special handling, so they are removed by the deduplication in stage two.
"""

from pyspark.sql import DataFrame, SparkSession

from halocline.functions.sql import quoted
from halocline.llm import recipe
from halocline.llm.frames import pack_columns, unpack_columns
from halocline.llm.jobs import read_table
from halocline.llm.language import fit_languages, identify_languages
from halocline.llm.mixing import mix_sources
from halocline.llm.packing import pack_pieces
from halocline.llm.secret_scan import find_secrets, redact
from halocline.llm.simhash import drop_near_duplicates
from halocline.llm.token_pieces import token_pieces
from halocline.llm.workers import temporary_models
from halocline.runtime import materialize, scratch

# Fraction of all tokens sampled into the mixture. Sampling is without replacement, so ids stay unique.
BUDGET_SHARE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language. Drop texts with no letters or no close match to a labelled language."""
    model = fit_languages(docs.filter(f"NOT {recipe.HELD_OUT}"))
    predictions_df = identify_languages(pack_columns(docs, text="text"), model)
    return _unpack_documents(
        predictions_df.filter("NOT rejected"), docs, lang="lang_pred"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with markers and update ``n_chars``. Other documents, including null texts, are unchanged."""
    redacted_df = redact(find_secrets(pack_columns(docs, text="text")))
    return _unpack_documents(
        redacted_df,
        docs,
        text="text",
        n_chars="if(size(secrets) > 0, length(text), box.n_chars)",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains, languages and sources that exceed their target weight. Empty texts have zero weight."""
    packed_df = pack_columns(
        docs, doc_id="doc_id", text="text", lang="lang", source="source"
    )
    return unpack_columns(
        mix_sources(
            recipe.with_mixing_columns(packed_df),
            recipe.MIX_WEIGHTS,
            BUDGET_SHARE,
            max_epochs=1,
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a packed sequence."""
    chunks_df = token_pieces(
        docs,
        recipe.tokenizer_path(recipe.TOKENIZER_FILE, None),
        recipe.END_ID,
        by_word=True,
    )
    return pack_pieces(chunks_df.selectExpr("*", "crc32(ids) AS ids_crc32"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage for the next stage.

    A stage's models are released as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as checkpoint:
        for stage in upstream_stages:
            with temporary_models():
                docs = checkpoint(stage(spark, docs, sf_dir))
        with temporary_models():
            return materialize(final_stage(spark, docs, sf_dir))


def _unpack_documents(
    packed_df: DataFrame, docs: DataFrame, **overrides: str
) -> DataFrame:
    """Unpack ``packed_df``, apply ``overrides`` and select the columns of ``docs`` in their original order."""
    unpacked_df = unpack_columns(packed_df, **overrides)
    return unpacked_df.select(*map(quoted, docs.columns))
