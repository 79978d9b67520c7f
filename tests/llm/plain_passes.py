"""Reference implementation of the HTML main-text extraction rules, using plain loops over a page's blocks."""

import re

from halocline.llm.html_blocks import HEADING_TAGS, Block, split_page
from halocline.llm.main_text import STOP_WORDS


def tokenize_block(block: Block) -> list[str]:
    return [word.rstrip(".,;:!?") for word in block.text.lower().split(" ")]


def density(block: Block, stop_words) -> float:
    return sum(word in stop_words for word in tokenize_block(block)) / len(
        tokenize_block(block)
    )


def classify_block(block: Block) -> str:
    num_chars = len(block.text)
    link_density = block.link_chars / len(block.text)
    is_sentence = (
        block.tag != "li"
        and block.text.count(" ") > 1
        and re.search(r"[.!?][\"”’»)]?$", block.text)
    )
    if link_density > 0.33 and block.tag in HEADING_TAGS:
        return "short"
    if link_density > 0.8:
        return "short" if is_sentence else "bad"
    if link_density > 0.33:
        return "near" if is_sentence and num_chars >= 70 else "thin"
    if num_chars < 70:
        return "short"
    if num_chars >= 200:
        return "good" if density(block, STOP_WORDS) >= 0.2 else "near"
    return "near" if density(block, STOP_WORDS) >= 0.1 else "thin"


def compute_block_weight(block: Block, block_class: str, tags: list[str]) -> float:
    is_hinted, is_separate = (
        tags[node] not in ("", "article", "form")
        for node in (block.hinted, block.separate)
    )
    if block.aside or block_class == "bad" or is_hinted and block_class != "good":
        return 0
    if is_hinted:
        return len(block.text) * (0.02 if is_separate else 0.25)
    if block.in_article:
        return max(len(block.text), 70)
    return len(block.text) if block_class in ("good", "near") else 0


def reference_main_text(html: str) -> str:
    blocks, containers = split_page(html)
    _, ends, tags, signatures, child_blocks = zip(*containers)
    block_classes = [classify_block(block) for block in blocks]
    prose_indices = [
        index
        for index, block_class in enumerate(block_classes)
        if block_class in ("good", "near")
    ]

    scores = [
        round(
            sum(
                compute_block_weight(blocks[index], block_classes[index], tags)
                for index in indices
            ),
            6,
        )
        for indices in child_blocks
    ]
    top_candidate = scores.index(max(scores))
    ancestors = [
        node for node in range(top_candidate, -1, -1) if top_candidate < ends[node]
    ]
    paragraphs = [
        index for index in child_blocks[top_candidate] if index in prose_indices
    ]
    title_search_blocks = blocks[: paragraphs[-1] + 1] if len(paragraphs) > 1 else []
    title_parent = [
        block.parent
        for block in title_search_blocks
        if block.tag == "h1" and not block.aside
    ][-1:]
    title_ancestors = [
        node
        for node in ancestors
        if title_parent
        and node <= title_parent[0] < ends[node]
        and tags[node] != "section"
    ]
    article_nodes, main_nodes = (
        [node for node in ancestors if tags[node] == tag] for tag in ("article", "main")
    )
    content_root = max(article_nodes or [0, *main_nodes, *title_ancestors])
    has_semantic_root = tags[content_root] in ("article", "main")

    content_nodes = {
        descendant
        for node, signature in enumerate(signatures)
        if signature == signatures[content_root]
        for descendant in range(node, ends[node])
    }
    in_content = [block.parent in content_nodes and not block.aside for block in blocks]
    confident_indices = [
        index
        for index in prose_indices
        if in_content[index] and blocks[index].hinted in ancestors
    ]
    content_stop_words = {
        word
        for index in child_blocks[top_candidate]
        for word in tokenize_block(blocks[index])
        if word in STOP_WORDS
    }

    def label_block(index: int, block: Block, block_class: str) -> str:
        if not in_content[index]:
            return "apart"
        if block.hinted not in ancestors:
            is_embedded = (
                content_root
                and block.separate in ancestors
                or confident_indices
                and confident_indices[0] < index < confident_indices[-1]
            )
            return (
                "good"
                if block_class == "good"
                and is_embedded
                and density(block, content_stop_words) >= 0.1
                else "apart"
            )
        if block_class in ("good", "bad"):
            return block_class
        if has_semantic_root:
            return "good" if block_class == "near" else "open"
        if (
            "©" in block.text
            and len(block.text) < 200
            or block_class == "thin"
            and not block.parent
        ):
            return "bad"
        return "doubtful" if block_class == "thin" else "open"

    labels = list(map(label_block, range(len(blocks)), blocks, block_classes))
    if "good" not in labels:
        lengths = [
            len(block.text) * (label in ("open", "doubtful"))
            for block, label in zip(blocks, labels)
        ]
        labels = [
            "good" if length == max(*lengths, 70) else label
            for length, label in zip(lengths, labels)
        ]

    def is_main_text(index: int, block: Block, label: str) -> bool:
        if label in ("good", "bad"):
            return label == "good"
        search_ranges = range(index - 1, -1, -1), range(index + 1, len(blocks))
        neighbors = [
            next((other for other in indices if labels[other] in ("good", "bad")), None)
            for indices in search_ranges
        ]
        good_neighbors = [
            other
            for other in neighbors
            if other is not None and labels[other] == "good"
        ]
        if label == "apart":
            return (
                in_content[index]
                and block_classes[index] != "bad"
                and block.hinted in [blocks[n].hinted for n in good_neighbors]
            )
        if has_semantic_root:
            return bool(good_neighbors) or None in neighbors
        is_heading = block.tag in HEADING_TAGS and neighbors[1] in good_neighbors
        return (
            len(good_neighbors) == 2
            and label == "open"
            or block.parent in [blocks[n].parent for n in good_neighbors]
            or is_heading
        )

    return " ".join(
        block.text
        for index, block in enumerate(blocks)
        if is_main_text(index, block, labels[index])
    )
