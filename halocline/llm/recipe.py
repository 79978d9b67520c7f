"""Default settings for the jobs and the corpus pipeline."""

import os
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from halocline.functions.sql import is_one_of, literal
from halocline.llm.frames import TEXT, words
from halocline.operators.columns import with_expressions

# Documents held out from language model training, used to evaluate its accuracy.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

# Each rule is (host, path, action).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Sources by domain. Any other source belongs to `DEFAULT_DOMAIN`.
DOMAINS = {
    "curated": ("src1", "src2", "src3", "src4"),
    "community": ("src5", "src6", "src7", "src8", "src9"),
}
DEFAULT_DOMAIN = "web"

# Mixing weights, relative to sibling nodes. Unlisted values default to 1.
MIX_WEIGHTS = {
    "domain": {"web": 5, "curated": 3, "community": 2},
    "lang": {"en": 10, "de": 4, "fr": 3, "es": 3},
    "source": {},
}

VOCABULARY_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 0


def tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {filename}."
        )
    return str(Path(directory, filename))


def with_mixing_columns(
    documents: DataFrame, domains: Mapping[str, Sequence[str]] = DOMAINS
) -> DataFrame:
    """Add each source's ``domain``, and the word count as ``n_tokens``."""
    cases = [
        f"WHEN {is_one_of('source', sources)} THEN {literal(domain)}"
        for domain, sources in domains.items()
    ]
    domain = f"CASE {' '.join(cases)} WHEN true THEN {literal(DEFAULT_DOMAIN)} END"
    return with_expressions(
        documents, domain=domain, n_tokens=f"bigint(size({words(TEXT)}))"
    )
