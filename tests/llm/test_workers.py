import mmap
import platform
from pathlib import Path

import pytest

from halocline.llm.workers import (
    apply_elementwise,
    broadcast_cached_model,
    release_freed_memory,
    temporary_models,
)
from tests.llm import samples


def test_models_with_same_loader_do_not_collide_within_a_task(spark):
    first_model, second_model = (
        broadcast_cached_model(spark, str, suffix) for suffix in ("!", "?")
    )
    columns = [
        apply_elementwise("text", lambda text, model=model: text + model(), "string")
        for model in (first_model, second_model)
    ]
    rows = samples.create_df(spark, enumerate("abcdef")).select(columns).collect()
    assert sorted(rows) == [(f"{letter}!", f"{letter}?") for letter in "abcdef"]


def test_temporary_models_destroys_only_broadcasts_created_in_scope(spark):
    def create_suffixed_df(suffix: str):
        model = broadcast_cached_model(spark, str, suffix)
        return samples.create_df(spark, [(1, "a")]).select(
            apply_elementwise("text", lambda text: text + model(), "string")
        )

    outer_df = create_suffixed_df("!")
    with temporary_models():
        scoped_df = create_suffixed_df("?")
        assert scoped_df.first() == ("a?",)
    assert (outer_df.first(), create_suffixed_df(".").first()) == (("a!",), ("a.",))
    with pytest.raises(Exception, match="destroyed"):
        scoped_df.collect()


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap can be trimmed"
)
def test_release_freed_memory_trims_fragmented_heap():
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    blocks = [bytearray(b"x") * 50_000 for _ in range(2000)]
    blocks = blocks[9::10]
    rss_before = get_rss_bytes()
    release_freed_memory()
    assert rss_before - get_rss_bytes() > 50_000_000
