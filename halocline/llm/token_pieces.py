"""Tokenize documents and split them into chunks that fit a training sequence."""

import re
import struct
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from halocline.llm.frames import TEXT
from halocline.llm.workers import MemoCache, apply_elementwise, broadcast_cached_model

SEQUENCE_TOKENS = 2048
ID_BYTES = 4

# Most words consist of Latin-1 letters, optionally followed by punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per token chunk, with only ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    The full text is tokenized and ``eos_id`` is appended, so a null or empty document has length 1.
    Only documents longer than ``max_tokens`` are split. ``ids`` holds packed little-endian uint32 values.
    Set ``by_word`` for a tokenizer that discards whitespace to cache the encoding of each distinct word.
    Duplicate rows produce duplicate chunks, null ids are preserved, and empty input gives empty output.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    get_encoder = broadcast_cached_model(
        documents.sparkSession, text_encoder, definition, by_word
    )
    packed_eos = struct.pack("<I", eos_id)
    bytes_per_chunk = max_tokens * ID_BYTES

    def encode_and_chunk(text: bytes) -> list[bytes]:
        ids = get_encoder()(text) + packed_eos
        return [
            ids[start : start + bytes_per_chunk]
            for start in range(0, len(ids), bytes_per_chunk)
        ]

    chunks = documents.select(
        "doc_id",
        apply_elementwise(f"binary({TEXT})", encode_and_chunk, "array<binary>").alias(
            "pieces"
        ),
    )
    return chunks.selectExpr("doc_id", "posexplode(pieces) AS (piece, ids)").selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens:d}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def text_encoder(definition: str, by_word: bool) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as packed token ids, given the tokenizer's JSON ``definition``."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        return _pack_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    if not by_word:
        return encode
    word_cache = MemoCache(_with_fast_path(tokenizer, encode))
    return lambda text: b"".join(map(word_cache.__getitem__, text.split()))


def _with_fast_path(
    tokenizer: Tokenizer, encode: Callable[[bytes], bytes]
) -> Callable[[bytes], bytes]:
    """Wrap ``encode`` to pass plain words directly to the tokenizer's model, at a quarter of the full pipeline's cost.

    Per-letter normalization is derived from the tokenizer. Falls back to ``encode`` if any probe word encodes differently.
    """
    model = tokenizer.model
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if normalizer is None or pre_tokenizer is None:
        return encode
    splits = {
        letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
        for letter in _LETTERS
    }
    translation_table = str.maketrans(
        {letter: "".join(part for part, _ in parts) for letter, parts in splits.items()}
    )
    suffix_cache = MemoCache(encode)

    def encode_fast(word: bytes) -> bytes:
        match = _PLAIN_WORD.fullmatch(word.decode())
        if not match:
            return encode(word)
        tokens = model.tokenize(match[1].translate(translation_table))
        return (
            _pack_ids([token.id for token in tokens]) + suffix_cache[match[2].encode()]
        )

    probe_words = [
        _LETTERS + _PUNCTUATION,
        *(f"Word{char}" for char in _LETTERS + _PUNCTUATION),
    ]
    probe_words += [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        encode_fast
        if all(
            encode_fast(word) == encode(word) for word in map(str.encode, probe_words)
        )
        else encode
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
