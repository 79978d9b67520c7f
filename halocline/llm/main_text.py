"""Extract the main text of web pages with two-pass, rule-based block classification (based on Pomikálek, 2011).

The first pass classifies each block using only its length, link density and stop-word density. The main
content is located where prose is concentrated, so misleading markup cannot hide it: a class or id only
affects blocks whose text is inconclusive. The second pass assigns undecided blocks the label of their nearest
decided neighbours. Python only splits the markup into blocks; the rules are array expressions evaluated
per row, so no shuffle is needed.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from halocline.functions.sql import is_one_of, literal
from halocline.llm.frames import pack_columns, let, prefix_sums, unpack_columns
from halocline.llm.html_blocks import HEADING_TAGS, PAGE_TYPE, SHORT_CHARS, split_page
from halocline.llm.workers import apply_elementwise

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was we "
    "were which will with you "
    "als am auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nach nicht sich sie und "
    "von wird zu "
    "à au avec ce dans de du elle en est et il je la le les ne nous par pas plus pour que qui se sont sur un une "
    "al como con del el las lo los más no o para pero por su una y"
).split()

LONG_CHARS = 200
LOW_STOP_DENSITY, HIGH_STOP_DENSITY = 0.1, 0.2
SOME_LINK_DENSITY, MAX_LINK_DENSITY = 0.33, 0.8

# Minimum number of paragraphs needed to infer the main content boundary. A single one may be just the lead.
STORY_PARAGRAPHS = 2
# Weights for prose in containers with a weak or strong boilerplate signal, used when locating the main content.
HINTED_WEIGHT, SEPARATE_WEIGHT = 0.25, 0.02

_SENTENCE_END = r"""[.!?]["”’»)]?$"""
_IS_HEADING = is_one_of("block.tag", sorted(HEADING_TAGS))


def extract_main_text(
    pages: DataFrame, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, space-separated in document order.

    Null, empty or all-boilerplate pages produce an empty string. Malformed markup is parsed on a best-effort basis.
    Blocks are not deduplicated. All rows, including duplicates, and all columns except an existing ``text`` are
    preserved. Empty input produces empty output.
    """
    page = apply_elementwise("html", split_page, PAGE_TYPE)
    parsed = pack_columns(pages, html="make_valid_utf8(coalesce(html, ''))").select(
        "box", page.alias("page")
    )
    is_stop_word = is_one_of("word", sorted(set(stop_words)))
    bindings = {
        "blocks": "page.blocks",
        "containers": "page.containers",
        "grades": f"transform(blocks, block -> {_classify_block(is_stop_word)})",
        **_find_main_content(is_stop_word),
        "judged": f"transform(blocks, (block, place) -> {_label_in_context()})",
        "labels": _ensure_good_block("judged"),
    }
    text = f"array_join({_select_content_blocks()}.text, ' ')"
    # Equivalent to `let`, whose deeply nested subscripts would make Spark recompute the data type for every row.
    for name, value in reversed(bindings.items()):
        text = f"concat_ws('', transform(array({value}), {name} -> {text}))"
    return unpack_columns(parsed, text=text)


def _split_words(text: str) -> str:
    return f"transform(split(lower({text}), ' '), token -> rtrim('.,;:!?', token))"


def _stop_word_density(is_stop_word: str) -> str:
    return let(
        "parts",
        _split_words("block.text"),
        f"size(filter(parts, word -> {is_stop_word})) / size(parts)",
    )


def _classify_block(is_stop_word: str) -> str:
    """Build SQL that classifies ``block`` as 'good', 'bad', 'near' (near-good), 'short' or 'thin' (list- or table-like).

    High link density does not make a sentence 'bad', and link-heavy headings are resolved from their neighbours.
    """
    is_sentence = f"""block.tag != 'li' AND size(split(block.text, ' ', 3)) = 3
        AND right(block.text, 2) RLIKE {literal(_SENTENCE_END)}"""
    stop_word_class = f"""CASE
        WHEN density >= {HIGH_STOP_DENSITY} AND chars >= {LONG_CHARS} THEN 'good'
        WHEN density >= {LOW_STOP_DENSITY} OR chars >= {LONG_CHARS} THEN 'near'
        ELSE 'thin' END"""
    block_class = f"""CASE
        WHEN block.link_chars / chars > {SOME_LINK_DENSITY} THEN CASE
            WHEN {_IS_HEADING} THEN 'short'
            WHEN block.link_chars / chars > {MAX_LINK_DENSITY} THEN if({is_sentence}, 'short', 'bad')
            ELSE if({is_sentence} AND chars >= {SHORT_CHARS}, 'near', 'thin') END
        WHEN chars < {SHORT_CHARS} THEN 'short'
        ELSE {let("density", _stop_word_density(is_stop_word), stop_word_class)} END"""
    return let("chars", "length(block.text)", block_class)


def _container_contains(container: str, descendant_id: str) -> str:
    return (
        f"({container}.number <= {descendant_id} AND {descendant_id} < {container}.end)"
    )


def _find_main_content(is_stop_word: str) -> dict[str, str]:
    """Build SQL bindings for the container with the most prose (``bulk``) and the main content around it (``story``).

    The main content is the enclosing article, falling back to the smallest container that also holds the title,
    then to the main element or whole page. It includes siblings with the same ``look``, and is never bounded by a
    section element.
    """
    is_prose = "grades[place] IN ('good', 'near')"
    has_boilerplate_hint = (
        "block.{0} > 0 AND containers[block.{0}].tag NOT IN ('article', 'form')".format
    )
    weight = f"""CASE
        WHEN block.aside OR grades[place] = 'bad' THEN 0D
        WHEN {has_boilerplate_hint("hinted")} THEN if(grades[place] = 'good', length(block.text), 0)
            * if({has_boilerplate_hint("separate")}, {SEPARATE_WEIGHT}D, {HINTED_WEIGHT}D)
        WHEN block.in_article THEN greatest(length(block.text), {SHORT_CHARS})
        ELSE if({is_prose}, length(block.text), 0) END"""
    sort_key = "struct(aggregate(one.own, 0D, (total, place) -> total + weights[place]), -one.number, one)"
    titles = "filter(slice(blocks, 1, array_max(paragraphs) + 1), block -> block.tag = 'h1' AND NOT block.aside)"
    is_content_root = f"""one.number = 0 OR one.tag IN ('article', 'main') OR one.tag != 'section'
        AND {_container_contains("one", "title")} AND size(paragraphs) >= {STORY_PARAGRAPHS}"""
    candidate_roots = f"filter(containers, one -> {_container_contains('one', 'bulk.number')} AND ({is_content_root}))"
    gap = "array_repeat(false, part.number - coalesce(get(parts, place - 1).end, 0))"
    mask = f"flatten(transform(parts, (part, place) -> concat({gap}, array_repeat(true, part.end - part.number))))"
    stop_words = f"filter({_split_words('blocks[place].text')}, word -> {is_stop_word})"
    content_stop_words = (
        f"array_distinct(flatten(transform(bulk.own, place -> {stop_words})))"
    )
    is_ambiguous = f"grades[place] = 'good' AND {_in_main_content()} AND {_in_secondary_container('hinted')}"
    is_main_prose = f"{is_prose} AND {_in_main_content()} AND NOT {_in_secondary_container('hinted')}"
    return {
        "weights": f"transform(blocks, (block, place) -> {weight})",
        "bulk": f"array_max(transform(containers, one -> {sort_key})).one",
        "paragraphs": f"filter(bulk.own, place -> {is_prose})",
        "title": f"try_element_at({titles}, -1).parent",
        "story": f"array_max(transform({candidate_roots}, one -> struct(one.tag = 'article', one))).one",
        "marked": "story.tag IN ('article', 'main')",
        "in_story": let(
            "parts", "filter(containers, one -> one.look = story.look)", mask
        ),
        "sure": f"array_compact(transform(blocks, (block, place) -> if({is_main_prose}, place, NULL)))",
        "story_words": f"if(size(filter(blocks, (block, place) -> {is_ambiguous})) > 0, {content_stop_words}, NULL)",
    }


def _in_main_content() -> str:
    return "(get(in_story, block.parent) IS TRUE AND NOT block.aside)"


def _in_secondary_container(field: str) -> str:
    """Build SQL that checks the block's ``hinted`` or ``separate`` container is not a layout wrapper around ``bulk``."""
    return f"(NOT {_container_contains(f'containers[block.{field}]', 'bulk.number')})"


def _label_in_context() -> str:
    """Build SQL that labels a classified block in context as 'good', 'bad', or undecided ('open' or 'doubtful').

    Blocks outside the main content flow are labelled 'apart'. They are also undecided and do not count as
    neighbours. Long prose in a ``hinted`` container stays 'good' if it shares the main content's stop words. In a
    ``separate`` container, it must also have main content both before and after it.
    """
    matches_content = f"""{_stop_word_density("array_contains(story_words, word)")} >= {LOW_STOP_DENSITY}
        AND (story.number > 0 AND NOT {_in_secondary_container("separate")}
            OR place > get(sure, 0) AND place < try_element_at(sure, -1))"""
    return f"""CASE
        WHEN NOT {_in_main_content()} THEN 'apart'
        WHEN {_in_secondary_container("hinted")} THEN if(grades[place] = 'good' AND {matches_content}, 'good', 'apart')
        WHEN grades[place] IN ('good', 'bad') THEN grades[place]
        WHEN marked THEN if(grades[place] = 'near', 'good', 'open')
        WHEN length(block.text) < {LONG_CHARS} AND contains(block.text, '©') THEN 'bad'
        WHEN grades[place] != 'thin' THEN 'open'
        ELSE if(block.parent > 0, 'doubtful', 'bad') END"""


def _ensure_good_block(labels: str) -> str:
    """Build SQL that promotes the longest undecided block to 'good' if the page has none, unless it is too short."""
    lengths = f"zip_with(blocks, {labels}, (block, label) -> if(label IN ('open', 'doubtful'), length(block.text), 0))"
    promoted = f"zip_with({labels}, lengths, (label, chars) -> if(chars = longest, 'good', label))"
    fallback_labels = let(
        "lengths",
        lengths,
        let("longest", f"greatest(array_max(lengths), {SHORT_CHARS})", promoted),
    )
    return f"if(array_contains({labels}, 'good'), {labels}, {fallback_labels})"


def _select_content_blocks() -> str:
    """Build SQL that selects the blocks that are labelled 'good' or inherit that label from their neighbours.

    The boundaries of an article or main element count as good neighbours, and page boundaries as bad ones. Between
    a good and a bad neighbour, an 'open' block is kept if it shares the good one's container or is its heading.
    A 'doubtful' block must meet that condition even between two good neighbours. An 'apart' block needs a good
    neighbour in the same ``hinted`` container.
    """
    prev_is_good, next_is_good = (
        f"coalesce(labels[{side}] = 'good', marked)" for side in ("before", "after")
    )
    in_flow_rule = f"""{prev_is_good} AND {next_is_good} AND labels[place] = 'open'
        OR {prev_is_good} AND (marked OR blocks[before].parent = block.parent)
        OR {next_is_good} AND (marked OR blocks[after].parent = block.parent OR {_IS_HEADING})"""
    is_good_sibling = "labels[side] = 'good' AND blocks[side].hinted = block.hinted"
    out_of_flow_rule = f"{_in_main_content()} AND grades[place] != 'bad' AND exists(array(before, after), side -> {is_good_sibling})"
    inherits_good = f"if(labels[place] = 'apart', {out_of_flow_rule}, {in_flow_rule})"
    neighbour_rule = let(
        "before",
        "get(decided, passed[place] - 1)",
        let("after", "get(decided, passed[place])", inherits_good),
    )
    is_decided = "labels[place] IN ('good', 'bad')"
    content_blocks = f"filter(blocks, (block, place) -> if({is_decided}, labels[place] = 'good', {neighbour_rule}))"
    decided_counts = prefix_sums(f"transform(labels, (_, place) -> int({is_decided}))")
    decided_indices = (
        f"array_compact(transform(labels, (_, place) -> if({is_decided}, place, NULL)))"
    )
    return let(
        "decided", decided_indices, let("passed", decided_counts, content_blocks)
    )
