"""In-memory reference implementation of the Merkle tree, fully rebuilt whenever a leaf changes."""

from hashlib import sha256

from halocline.llm.manifest import FIELDS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def compute_leaf_hash(document: dict) -> str:
    values = (document[name] for name in FIELDS)
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def group_leaves_by_source(documents: list[dict]) -> dict[str | None, list[tuple]]:
    """Group ``(doc_id, leaf hash)`` pairs by source, with both sources and leaves in tree order."""

    def sort_key(document: dict) -> tuple:
        source = document["source"]
        doc_id = document["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            compute_leaf_hash(document),
        )

    leaves_by_source = {}
    for document in sorted(documents, key=sort_key):
        leaves_by_source.setdefault(document["source"], []).append(
            (document["doc_id"], compute_leaf_hash(document))
        )
    return leaves_by_source


def build_tree_levels(leaves: list[str], fanout: int) -> list[list[str]]:
    levels = [leaves]
    while len(top_level := levels[-1]) > 1:
        levels.append(
            [
                digest("".join(top_level[start : start + fanout]))
                for start in range(0, len(top_level), fanout)
            ]
        )
    return levels


def build_trees(
    leaves_by_source: dict, fanout: int = 3
) -> dict[tuple, list[list[str]]]:
    """Return the levels of each source's subtree and of the top-level tree built from their roots."""
    trees = {
        (False, source): build_tree_levels([leaf for _, leaf in entries], fanout)
        for source, entries in leaves_by_source.items()
    }
    return trees | {
        (True, None): build_tree_levels(
            [levels[-1][0] for levels in trees.values()], fanout
        )
    }


def replace_leaf(
    leaves_by_source: dict, source: str | None, position: int, leaf: str
) -> dict:
    entries = list(leaves_by_source[source])
    entries[position] = (entries[position][0], leaf)
    return leaves_by_source | {source: entries}


def get_sibling_hashes(
    levels: list[list[str]], position: int, fanout: int
) -> list[str]:
    siblings = []
    for level in levels[:-1]:
        start = position - position % fanout
        siblings += [
            node
            for index, node in enumerate(level[start : start + fanout], start)
            if index != position
        ]
        position //= fanout
    return siblings


def expected_audit_rows(
    documents: list[dict], new_leaves: dict, fanout: int = 3
) -> list[dict]:
    """Return the expected audit row per document, given the changed leaf hashes in ``new_leaves`` (keyed by ID)."""
    leaves_by_source = group_leaves_by_source(documents)
    trees = build_trees(leaves_by_source, fanout)
    rows = []
    top_tree = trees[True, None]
    for source_index, (source, entries) in enumerate(leaves_by_source.items()):
        for position, (doc_id, leaf) in enumerate(entries):
            rebuilt = build_trees(
                replace_leaf(
                    leaves_by_source, source, position, new_leaves.get(doc_id, leaf)
                ),
                fanout,
            )
            proof = get_sibling_hashes(
                trees[False, source], position, fanout
            ) + get_sibling_hashes(top_tree, source_index, fanout)
            roots = {
                "subroot": top_tree[0][source_index],
                "root": top_tree[-1][0],
                "folded_root": rebuilt[True, None][-1][0],
            }
            checks = {
                "proof_sha256": digest("".join(proof)),
                "verified": roots["folded_root"] == roots["root"],
            }
            rows.append(
                {"doc_id": doc_id, "source": source, "leaf": leaf} | roots | checks
            )
    return rows
