"""Pack pieces into sequences with the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Sequences are filled one at a time. A bitset subset-sum over the remaining lengths finds the fullest
combination that includes the longest piece, and those pieces are removed. The algorithm uses only lengths.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halocline.functions.sql import aliased_columns
from halocline.llm.frames import pack_columns, unpack_columns
from halocline.llm.token_pieces import SEQUENCE_TOKENS
from halocline.runtime import materialize

# Pieces are hash-partitioned into pools of about this size. Each pool may leave one sequence partly empty.
POOL_PIECES = 50_000


def pack_pieces(
    pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps between pieces.

    Requires the columns ``doc_id``, ``piece`` and ``length``. Every row is assigned once, including
    duplicates, and ties on length are broken by id and piece. A piece that fills a sequence, or whose
    length is null, 0 or over ``max_tokens``, gets its own sequence. Input columns are preserved unless
    overwritten. Empty input produces empty output.
    """
    # Materialize so that row numbers are stable across task retries. A sequence's id is its first piece's row number.
    numbered = materialize(pack_columns(pieces, number="monotonically_increasing_id()"))
    packable = numbered.select(
        "number", "box.doc_id", "box.piece", "box.length"
    ).filter(f"length BETWEEN 1 AND {max_tokens - 1:d}")
    num_pools = max(1, -(-packable.count() // pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "number")]
        )
        row_numbers = pool["number"].to_numpy()
        lengths = pool["length"].to_pylist()
        sequence_ids = np.empty_like(row_numbers)
        offsets = np.empty_like(row_numbers)
        for indices in minimum_slack_bins(lengths, max_tokens):
            offset = 0
            for index in indices:
                sequence_ids[index], offsets[index] = row_numbers[indices[0]], offset
                offset += lengths[index]
        return pa.table(
            {"number": row_numbers, "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled = packable.selectExpr(
        "*", f"pmod(xxhash64(number), {num_pools}) AS pool"
    ).groupBy("pool")
    assignments = pooled.applyInArrow(
        pack_pool, "number long, sequence_id long, offset long"
    )
    assigned = numbered.join(assignments, "number", "left")
    return unpack_columns(
        assigned,
        sequence_id="coalesce(sequence_id, number)",
        offset="coalesce(offset, 0)",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, concatenated ``ids``, and each piece's document and offset.

    Null ``doc_id`` values are preserved, and duplicate pieces are distinguished by offset. Empty input produces no rows.
    """
    grouped = packed.groupBy("sequence_id").agg(
        *aliased_columns(
            length="sum(length)",
            parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
        )
    )
    ids = "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))"
    return grouped.select(
        "sequence_id",
        "length",
        *aliased_columns(ids=ids, doc_ids="parts.doc_id", offsets="parts.offset"),
    )


def minimum_slack_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin's indices into ``lengths``. Bins start with the longest piece, saving short ones for later gaps."""
    indices_by_length = defaultdict(list)
    for index in reversed(sorted(range(len(lengths)), key=lengths.__getitem__)):
        indices_by_length[lengths[index]].append(index)

    def pop_index(length: int) -> int:
        index = indices_by_length[length].pop()
        if not indices_by_length[length]:
            del indices_by_length[length]
        return index

    while indices_by_length:
        longest_index = pop_index(next(iter(indices_by_length)))
        yield [
            longest_index,
            *map(
                pop_index,
                best_subset_sum(indices_by_length, capacity - lengths[longest_index]),
            ),
        ]


def best_subset_sum(pieces_by_length: Mapping[int, Sized], capacity: int) -> list[int]:
    """Return the lengths with the largest sum within ``capacity``. ``pieces_by_length`` must be ordered longest first.

    Bit ``s`` of ``reachable`` is set if a subset of the lengths seen so far sums to ``s``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in filter(capacity.__ge__, pieces_by_length):
        for _ in range(min(len(pieces_by_length[length]), capacity // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = []
    remaining = reachable.bit_length() - 1
    for length, reachable_before in reversed(steps):
        if not reachable_before >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]
