import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from halocline.llm import jobs, recipe
from halocline.llm.packing import assemble_sequences, minimum_slack_bins, pack_pieces
from halocline.llm.token_pieces import text_encoder, token_pieces
from tests.llm import samples
from tests.support.compare import read_rows, collect_rows

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(
    rows: list[tuple], tokenizer_name: str, max_length: int
) -> Counter:
    tokenizer = Tokenizer.from_file(recipe.tokenizer_path(tokenizer_name, None))
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_ids = ids[start : start + max_length]
            pieces[
                doc_id,
                piece_index,
                start,
                len(piece_ids),
                struct.pack(f"<{len(piece_ids)}I", *piece_ids),
            ] += 1
    return pieces


def validate_sequences(rows: list[dict], capacity: int) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for pieces in sequences.values():
        *starts, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert starts == [piece["offset"] for piece in pieces] and end <= capacity
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_bin_starts_with_longest_piece_and_minimizes_slack(lengths):
    remaining = set(range(len(lengths)))
    for first, *rest in minimum_slack_bins(lengths, 30):
        assert lengths[first] == max(lengths[index] for index in remaining)
        remaining.remove(first)
        subset_sums = {
            sum(lengths[index] for index in subset)
            for n in range(len(remaining) + 1)
            for subset in combinations(remaining, n)
        }
        assert sum(lengths[index] for index in rest) == max(
            total for total in subset_sums if total <= 30 - lengths[first]
        )
        for index in rest:
            remaining.remove(index)
    assert not remaining


def test_minimum_slack_uses_fewer_bins_than_best_fit_decreasing():
    assert list(minimum_slack_bins([5, 4, 3, 3, 3, 2], 10)) == [[0, 2, 5], [1, 3, 4]]


@pytest.mark.parametrize("keeps_punctuation_in_words", [False, True])
def test_per_word_encoding_matches_full_text_encoding(keeps_punctuation_in_words):
    tokenizer = Tokenizer.from_file(recipe.tokenizer_path(recipe.TOKENIZER_FILE, None))
    if keeps_punctuation_in_words:
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encode = text_encoder(tokenizer.to_str(), by_word=True)
    fragments = [
        *"aTJéÉßªµÿİΣ \n\u00a0\x1c\u0301\u030c.,!*'s7€",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.sampled_from(fragments), max_size=12).map("".join))
    def assert_encodings_match(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == struct.pack(f"<{len(ids)}I", *ids)

    assert_encodings_match()


@pytest.mark.parametrize(
    "name, by_word", [(recipe.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packing(spark, name, by_word):
    documents_df = samples.with_conflicting_columns(
        samples.create_df(spark, samples.make_edge_case_rows()),
        "piece",
        "pieces",
        "ids",
    )
    pieces_df = token_pieces(
        documents_df, recipe.tokenizer_path(name, None), 0, 128, by_word
    )
    packed_df = pack_pieces(samples.with_conflicting_columns(pieces_df, "offset"), 128)
    rows = collect_rows(packed_df)
    samples.assert_conflicting_columns_preserved(rows)
    assert Counter(
        tuple(row[column] for column in pieces_df.columns) for row in rows
    ) == reference_pieces(samples.make_edge_case_rows(), name, 128)
    expected = {
        sequence_id: b"".join(piece["ids"] for piece in pieces)
        for sequence_id, pieces in validate_sequences(rows, 128).items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    } == expected


def test_each_pool_adds_at_most_one_extra_sequence(spark):
    rng = random.Random(1)
    pieces = [(7, 0, 11)] * 1000 + [
        (doc_id, 0, rng.randint(1, 60)) for doc_id in range(2000)
    ]
    rows = collect_rows(
        pack_pieces(
            samples.create_df(spark, pieces, PIECE_SCHEMA), 256, pool_pieces=500
        )
    )
    assert Counter(
        (row["doc_id"], row["piece"], row["length"]) for row in rows
    ) == Counter(pieces)
    assert (
        len(validate_sequences(rows, 256))
        <= math.ceil(sum(piece[2] for piece in pieces) / 256) + 6
    )


def test_isolates_invalid_lengths_and_handles_empty_input(spark):
    rows = collect_rows(
        pack_pieces(
            samples.create_df(
                spark, [(1, 0, None), (2, None, 0), (3, 0, 9), (4, 0, 1)], PIECE_SCHEMA
            ),
            8,
        )
    )
    assert len({row["sequence_id"] for row in rows}) == 4
    assert collect_rows(pack_pieces(samples.create_df(spark, [], PIECE_SCHEMA))) == []


def test_packing_plan_job_matches_reference_and_is_near_optimal(spark, small_dir):
    rows = collect_rows(jobs.packing_plan(spark, small_dir))
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    ]
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(documents, recipe.TOKENIZER_FILE, 2048)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert (
        len(validate_sequences(rows, 2048))
        <= math.ceil(sum(row["length"] for row in rows) / 2048) + 1
    )
