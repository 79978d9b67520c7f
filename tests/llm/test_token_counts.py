import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from halocline.llm import jobs, recipe
from halocline.llm.token_counts import (
    PieceCounter,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm import samples
from tests.support.compare import read_rows, collect_rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return recipe.tokenizer_path(recipe.VOCABULARY_FILE, None)


def make_reference_token_counter(vocabulary: Vocabulary):
    """Return a token counter that uses the ``tokenizers`` Unigram model without pre-tokenization."""
    min_score = min(vocabulary.scores.values())
    byte_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    pieces = [("<unk>", min_score), *byte_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    return lambda text: (
        len(tokenizer.encode(f" {text}".replace(" ", "▁")).ids) if text else 0
    )


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("abéx ", max_size=14),
    st.booleans(),
)
def test_counts_match_tokenizers_library_with_tied_scores(scores, text, byte_fallback):
    assert PieceCounter(scores, byte_fallback).count(
        text
    ) == make_reference_token_counter(Vocabulary(scores, byte_fallback))(text)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1, "a": -1, "bc": -1, "▁ab": -2, "c": -1}
    assert PieceCounter(scores, False).count("abc") == 3


# Serialized normalizer settings that can be appended to a SentencePiece model.
NORMALIZERS = {
    "unchanged": b"",
    "no_leading_space": b"\x1a\x02\x18\x00",
    "single_spaces": b"\x1a\x02\x20\x01",
}


@pytest.mark.parametrize("normalizer", NORMALIZERS)
def test_counts_match_sentencepiece(normalizer, model_file, small_dir, tmp_path):
    # SentencePiece sums scores in single precision, so raise the -1e9 scores enough to keep the sums exact. The
    # appended trainer setting forces it to use the unigram algorithm for this vocabulary.
    patched_model = (
        Path(model_file)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    )
    unigram_file = tmp_path / "unigram.model"
    unigram_file.write_bytes(
        patched_model + b"\x12\x02\x18\x01" + NORMALIZERS[normalizer]
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(unigram_file))
    counter = PieceCounter(*read_vocabulary(str(unigram_file)))
    sentences = [
        sentence
        for row in read_rows(small_dir, "documents")
        for sentence in row["text"].split(".")
    ]
    sentences += ["", "   ", "  wide    gaps  ", "ﬁne 😀"]
    assert [counter.count(sentence) for sentence in sentences] == [
        len(ids) for ids in processor.encode(sentences)
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model_file):
    vocabulary = read_vocabulary(model_file)
    documents_df = samples.create_df(
        spark, samples.make_edge_case_rows("  two    gaps ▁ here  ")
    )
    rows = collect_rows(
        count_tokens(
            samples.with_conflicting_columns(documents_df, "n_tokens"), vocabulary
        )
    )
    samples.assert_conflicting_columns_preserved(rows)
    assert len(rows) == documents_df.count()
    assert [row["n_tokens"] for row in rows] == list(
        map(make_reference_token_counter(vocabulary), (row["text"] for row in rows))
    )
    assert collect_rows(count_tokens(samples.create_df(spark, []), vocabulary)) == []


def test_token_counts_job_matches_reference(spark, small_dir, model_file):
    reference_counter = make_reference_token_counter(read_vocabulary(model_file))
    expected = {
        row["doc_id"]: reference_counter(row["text"])
        for row in read_rows(small_dir, "documents")
    }
    assert dict(jobs.token_counts(spark, small_dir).collect()) == expected
