"""A Merkle manifest of a dataset, stored as a persistent tree with one version per changed document.

Each document is a leaf. The leaves of a source are sorted by ``doc_id`` and hashed in groups, level by
level, up to the source's subroot. The subroots, sorted by source, are hashed the same way up to the root.
Digests are lowercase hex SHA-256, and a parent's digest is the hash of its children's concatenated digests.

The tree is stored in aligned blocks of a few levels, one row per block, so a whole source is never collected.
The block roots of one tier are the members of the next tier's blocks. Stored nodes are immutable and versions
use path copying: a version copies only its leaf's ancestors, first within the leaf's block and then through
the upper tiers, and shares every other node with the original.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from halocline.functions.sql import literal, aliased_columns, quoted
from halocline.llm.frames import let
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.numbering import SEGMENT, with_segments
from halocline.operators.skew import salted_join
from halocline.runtime import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
BLOCK_LEVELS = 5

# Columns that identify a node. Its tree is either a source tree or the upper tree, which starts at level 1 above the subroots.
NODE_KEYS = ["tree", "level", "position"]
_BLOCK_KEYS = ["tree", "first"]
_SOURCE_TREE = "struct(false AS upper, string(source) AS source)"
_UPPER_TREE = "struct(true AS upper, string(NULL) AS source)"

# Leaf digest of a deleted document. No real document has it, because even a null field serializes to a non-empty string.
_TOMBSTONE_DIGEST = "sha2('', 256)"


def leaf_digest(fields: Sequence[str] = FIELDS) -> str:
    """Return SQL for a row's digest. A null field is serialized as ``-``, any other as ``<byte length>:<text>``."""
    string_exprs = (f"string({quoted(name)})" for name in fields)
    serialized = (
        f"coalesce(octet_length({expr}) || ':' || {expr}, '-')" for expr in string_exprs
    )
    return f"sha2(concat({', '.join(serialized)}), 256)"


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    fanout: int = FANOUT,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Build the Merkle tree of ``documents`` as a table of blocks, to save with them and pass to `audit_documents`.

    Each block has its ``tier`` and ``tree``, the ``base_level`` of its members, the position of the ``first`` one,
    the digests of its ``levels`` from the bottom up, and its members' ``doc_ids`` or ``children`` blocks.

    Every row becomes a leaf, including duplicates, regardless of nulls or length. Null sources and ids sort first,
    and ties on id are broken by digest. An incomplete last group is hashed even if it has only one node, but the
    root of a single-leaf tree is that leaf. Columns other than ``source``, ``doc_id`` and ``fields`` are ignored.
    Empty input produces no blocks.
    """
    build_tiers = partial(_build_tiers, fanout=fanout, block_levels=block_levels)
    # The serial number lets many identical rows be split across segments; their relative order does not matter.
    hashed = documents.select(
        *aliased_columns(tree=_SOURCE_TREE, member="doc_id", digest=leaf_digest(fields))
    )
    leaves = materialize(
        with_expressions(hashed, serial="monotonically_increasing_id()")
    )
    source_tiers = build_tiers(_with_positions(leaves, ["member", "digest", "serial"]))
    subroots = with_expressions(_block_roots(source_tiers[-1]), tree=_UPPER_TREE)
    tiers = [*source_tiers, *build_tiers(_with_positions(subroots, ["member"]))]
    return union_by_name(
        with_expressions(blocks, tier=str(tier)).withColumnRenamed(
            "members", "children" if tier else "doc_ids"
        )
        for tier, blocks in enumerate(tiers)
    )


def audit_documents(
    manifest: DataFrame,
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify ``documents`` against a manifest, creating a tree version for each changed or deleted leaf.

    Returns one row per manifest leaf, with its ``doc_id``, its ``source`` and:

    - ``leaf``, ``subroot`` and ``root``, as recorded;
    - ``proof``: for each level up to the root, the parent ``node`` and the sibling digests ``before`` and ``after``;
    - ``copies``: the nodes copied for the leaf's version, from the new leaf up; empty if the leaf is unchanged;
    - ``folded_root``, the root of that version, and whether it matches ``trusted_root`` (``verified``).

    The root is also recomputed from the proof for unchanged leaves, so a document modified together with its
    manifest entry fails verification. The trusted root defaults to the recorded one; passing a root stored
    elsewhere also detects a rebuilt manifest.

    The new leaf is the digest of the document with the same id (null-safe): the minimum digest if several match,
    or the tombstone digest if none does. Use `find_unlisted_documents` for documents missing from the manifest.
    """
    blocks = manifest.filter("tier = 0")
    changes = _find_changed_leaves(
        blocks,
        documents.select(
            *aliased_columns(id="struct(doc_id)", leaf=leaf_digest(fields))
        ),
    )
    leaves = f"""transform(doc_ids, (doc_id, slot) -> struct(doc_id AS doc_id, levels[0][slot] AS leaf,
        first + slot AS position, changes[slot] AS new_leaf, {_path_in_block("slot")} AS within))"""
    rows = _with_ancestor_paths(blocks, manifest).join(
        changes.hint("merge"), _BLOCK_KEYS, "left"
    )
    rows = rows.selectExpr("tree", "subroot", "root", "above", f"inline({leaves})")

    new_leaf = "array(struct(tree, 0 AS level, position, new_leaf AS digest))"
    block_copies = with_expressions(
        rows,
        copies=f"if(new_leaf IS NULL, NULL, {_copy_ancestors(new_leaf, 'within')})",
    )
    versions = with_expressions(
        block_copies,
        copies=f"if(new_leaf IS NULL, array(), {_copy_ancestors('copies', 'above')})",
    )
    recomputed_root = f"aggregate(concat(within, above), leaf, (child, step) -> {_parent_digest('child')})"
    return with_expressions(
        versions,
        folded_root=f"coalesce(try_element_at(copies, -1).digest, {recomputed_root})",
    ).selectExpr(
        *(
            "doc_id",
            "tree.source",
            "leaf",
            "subroot",
            "root",
            "concat(within, above) AS proof",
        ),
        *(
            "copies",
            "folded_root",
            f"folded_root = coalesce({literal(trusted_root)}, root) AS verified",
        ),
    )


def find_unlisted_documents(
    manifest: DataFrame, documents: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of each new or changed document whose digest is not in the manifest."""
    recorded = (
        manifest.filter("tier = 0").selectExpr("explode(levels[0]) AS leaf").distinct()
    )
    return (
        documents.selectExpr("doc_id", f"{leaf_digest(fields)} AS leaf")
        .distinct()
        .join(recorded, "leaf", "anti")
    )


def get_tree_nodes(manifest: DataFrame, version: DataFrame | None = None) -> DataFrame:
    """Return each node's `NODE_KEYS` and ``digest``, as recorded or as of ``version`` (one `audit_documents` row)."""
    stored_nodes = (
        manifest.selectExpr(
            "tree",
            "first",
            "base_level",
            "fanout",
            "posexplode(levels) AS (up, digests)",
        )
        .filter("up > 0 OR tier = 0")
        .selectExpr(
            "tree",
            "base_level + up AS level",
            f"{_ancestor_position('first', 'up')} AS first",
            "posexplode(digests)",
        )
        .selectExpr("tree", "level", "first + pos AS position", "col AS digest")
    )
    if version is None:
        return stored_nodes
    copied_nodes = version.selectExpr("inline(copies)")
    return union_by_name(
        [stored_nodes.join(copied_nodes, NODE_KEYS, "left_anti"), copied_nodes]
    )


def _with_positions(members: DataFrame, order: list[str]) -> DataFrame:
    """Add each member's zero-based ``position`` in its tree. Large trees are numbered in segments."""
    segmented = with_segments(members, ["tree", *order])
    counts = segmented.groupBy("tree", SEGMENT).count()
    offset_expr = (
        f"sum(count) OVER (PARTITION BY tree ORDER BY {SEGMENT}) - count AS earlier"
    )
    # Safe to broadcast: only a segment's first tree can have a nonzero offset, and the number of segments is bounded.
    offsets = broadcast(
        counts.selectExpr("tree", SEGMENT, offset_expr).filter("earlier > 0")
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {SEGMENT}, tree ORDER BY {', '.join(order)})"
    )
    numbered = with_expressions(segmented, position=row_number_expr).join(
        offsets, ["tree", SEGMENT], "left"
    )
    return numbered.selectExpr(
        "tree", "coalesce(earlier, 0) + position - 1 AS position", "member", "digest"
    )


def _build_tiers(members: DataFrame, fanout: int, block_levels: int) -> list[DataFrame]:
    """Hash numbered members in aligned blocks, then repeat on the block roots until every tree is a single block."""
    block_size, tiers = fanout**block_levels, []
    parent_digests = f"""transform(sequence(1, size(top), {fanout:d}),
        start -> sha2(array_join(slice(top, start, {fanout:d}), ''), 256))"""
    # Only the first block can hold a whole tree and stop early. The others must match the height of their siblings.
    append_level = (
        f"if(first = 0 AND size(top) = 1, built, array_append(built, {parent_digests}))"
    )
    merge_expr = let("top", "element_at(built, -1)", append_level)
    while not tiers or not tiers[-1].filter("first > 0").isEmpty():
        blocks = members.groupBy(
            "tree", *aliased_columns(first=f"position - position % {block_size}")
        ).agg(
            *aliased_columns(
                held="sort_array(collect_list(struct(position, member, digest)))"
            )
        )
        levels = f"aggregate(sequence(1, {block_levels:d}), array(held.digest), (built, _) -> {merge_expr})"
        layout = aliased_columns(
            base_level=str(len(tiers) * block_levels), fanout=str(fanout)
        )
        tiers.append(
            materialize(
                blocks.select(
                    *_BLOCK_KEYS,
                    *layout,
                    *aliased_columns(levels=levels, members="held.member"),
                )
            )
        )
        members = with_expressions(
            _block_roots(tiers[-1]), position=f"member.first DIV {block_size}"
        )
    return tiers


def _block_roots(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "tree", "struct(tree, first) AS member", "element_at(levels, -1)[0] AS digest"
    )


def _find_changed_leaves(blocks: DataFrame, current_leaves: DataFrame) -> DataFrame:
    """Return a map of slot to new leaf for each block with recorded leaves missing from ``current_leaves``."""
    current_leaves = materialize(current_leaves.distinct())
    recorded = blocks.selectExpr(
        *_BLOCK_KEYS, "posexplode(arrays_zip(doc_ids, levels[0])) AS (slot, held)"
    )
    recorded = recorded.selectExpr(
        *_BLOCK_KEYS, "slot", "struct(held.doc_ids AS doc_id) AS id", "held.`1` AS leaf"
    )
    unmatched = salted_join(
        recorded, current_leaves.select("leaf"), ["leaf"], "first + slot", "left_anti"
    )
    replacements = materialize(
        current_leaves.groupBy("id").agg(*aliased_columns(new_leaf="min(leaf)"))
    )
    replaced = salted_join(
        materialize(unmatched.drop("leaf")),
        replacements,
        ["id"],
        "first + slot",
        "left",
    )
    changes = f"map_from_entries(collect_list(struct(slot, coalesce(new_leaf, {_TOMBSTONE_DIGEST}))))"
    return replaced.groupBy(_BLOCK_KEYS).agg(*aliased_columns(changes=changes))


def _with_ancestor_paths(blocks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add to each leaf block its ``subroot``, its ``root`` and the proof path ``above`` it, shared by all its leaves.

    Paths are propagated down tier by tier, one row per block. They are far larger than their tier's size on disk
    suggests, so they are never broadcast.
    """
    (top_tier,) = manifest.selectExpr("coalesce(max(tier), 1)").first()
    current_blocks = with_expressions(
        manifest.filter(f"tier = {top_tier}"),
        above="array()",
        subroot="string(NULL)",
        root="element_at(levels, -1)[0]",
    )
    children = f"""transform(children, (child, slot) ->
        struct(child AS child, levels[0][slot] AS digest, {_path_in_block("slot")} AS within))"""
    for tier in reversed(range(top_tier)):
        paths = current_blocks.selectExpr(
            "tree.upper", "above", "subroot", "root", f"inline({children})"
        ).selectExpr(
            "child.*",
            "concat(within, above) AS above",
            "if(upper, digest, subroot) AS subroot",
            "root",
        )
        current_blocks = (manifest.filter(f"tier = {tier}") if tier else blocks).join(
            paths.hint("merge"), _BLOCK_KEYS
        )
    return current_blocks


def _path_in_block(slot: str) -> str:
    """Return SQL for the proof path from a member to its block's root: each parent and the siblings on either side."""
    node = f"struct(tree, base_level + up + 1 AS level, {_ancestor_position(f'first + {slot}', 'up + 1')} AS position)"
    step = f"""struct({node} AS node,
        array_join(slice(levels[up], own - own % fanout + 1, own % fanout), '') AS before,
        array_join(slice(levels[up], own + 2, fanout - 1 - own % fanout), '') AS after)"""
    index_in_level = f"int({_ancestor_position(slot, 'up')})"
    return f"transform(array_repeat(0, size(levels) - 1), (_, up) -> {let('own', index_in_level, step)})"


def _ancestor_position(position: str, levels_up: str) -> str:
    return f"({position}) DIV bigint(pow(fanout, {levels_up}))"


def _parent_digest(child: str) -> str:
    return f"sha2(concat(step.before, {child}, step.after), 256)"


def _copy_ancestors(copies: str, path: str) -> str:
    """Return SQL that extends ``copies`` along ``path``, hashing each parent from the last copy and its shared siblings."""
    digest = _parent_digest("element_at(made, -1).digest")
    parent_fields = ", ".join(
        [*(f"step.node.{name} AS {name}" for name in NODE_KEYS), f"{digest} AS digest"]
    )
    return f"aggregate({path}, {copies}, (made, step) -> array_append(made, struct({parent_fields})))"
