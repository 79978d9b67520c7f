"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its host labels reversed, each rule is a prefix that defines a key interval, and any two intervals are
nested or disjoint. Rules and URLs are sorted together and scanned with a stack of open rules. Neither
side is broadcast, and a host with many URLs is spread across range partitions by path.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from halocline.functions.sql import literal, literal_list, aliased_columns
from halocline.llm.frames import pack_columns, unpack_columns
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.numbering import SEGMENT, with_segments
from halocline.operators.skew import salted_join
from halocline.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")

# Sweep-line event types, in sort order. For equal keys, a rule opens before a URL is matched.
_OPEN, _URL, _CLOSE = 0, 1, 2


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` (or null), and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule wins; ties go to the longer host, then to blocking.
    Rules without a host or an action are ignored, and a rule without a path matches every path.

    The host is everything between the first ``://`` and the path, ASCII-lowercased. A URL that is null
    or lacks ``://`` has an empty host and path, so it gets the ``default`` verdict. There is no URL
    length limit. All rows, including duplicates, and all columns that are not replaced are preserved.
    Empty input gives empty output.
    """
    extract_template = (
        f"regexp_extract(make_valid_utf8(coalesce(url, '')), {_HOST_AND_PATH}, {{}})"
    )
    parsed = pack_columns(
        pages,
        host=_ascii_lower(extract_template.format(1)),
        path=extract_template.format(2),
    )
    best_rules = materialize(
        _find_best_rules(parsed.select("host", "path").distinct(), rules)
    )
    joined = salted_join(parsed, best_rules, ["host", "path"], "to_json(box)", "left")
    return unpack_columns(
        joined,
        host="host",
        path="path",
        rule="rule",
        verdict=f"coalesce(action, {literal(default)})",
    )


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``action`` for each host and path that matches at least one rule."""
    valid_rules = rules.filter("host != '' AND action IS NOT NULL").select(
        *aliased_columns(
            host=_ascii_lower("host"),
            path="coalesce(path, '')",
            action="string(action)",
        )
    )
    prefixes = valid_rules.distinct().select(
        *aliased_columns(
            labels=_reversed_host_labels("host"),
            key=_prefix_key(_reversed_host_labels("host")),
            rule="host || path",
            action="action",
        )
    )
    (depths,) = prefixes.selectExpr("sort_array(collect_set(size(labels)))").first()
    # Each URL gets one key per domain suffix that has the same label count as some rule's host.
    probe_depths = f"filter(CAST(array({literal_list(depths)}) AS array<int>), depth -> depth <= size(labels))"
    probes = with_expressions(urls, labels=_reversed_host_labels("host")).selectExpr(
        "*", f"explode({probe_depths}) AS depth"
    )
    events = union_by_name(
        [
            prefixes.selectExpr("key", f"{_OPEN} AS event", "rule", "action"),
            prefixes.selectExpr(
                "concat(key, X'FF') AS key", f"{_CLOSE} AS event", "rule", "action"
            ),
            probes.selectExpr(
                f"{_prefix_key('slice(labels, 1, depth)')} AS key",
                f"{_URL} AS event",
                "host",
                "path",
                "depth",
            ),
        ]
    )
    segmented = with_segments(materialize(events), ["key"])
    # Replicate each rule to every segment its interval overlaps, so segments can be scanned independently.
    rule_bounds = segmented.filter(f"event != {_URL}").groupBy("rule", "action")
    replicated_rules = rule_bounds.agg(
        *aliased_columns(
            key="min(key)", ranges=f"sequence(min({SEGMENT}), max({SEGMENT}))"
        )
    ).selectExpr(
        "* EXCEPT (ranges)", f"{_OPEN} AS event", f"explode(ranges) AS {SEGMENT}"
    )
    merged = union_by_name(
        [segmented.filter(f"event = {_URL}"), replicated_rules]
    ).repartition(SEGMENT)
    matches = merged.sortWithinPartitions(SEGMENT, "key", "event", "action").mapInArrow(
        _match_longest_prefix,
        "host string, path string, depth int, rule string, action string",
    )
    best_matches = matches.groupBy("host", "path").agg(
        *aliased_columns(best="max(struct(length(rule), depth, rule, action))")
    )
    return best_matches.select("host", "path", "best.rule", "best.action")


def _match_longest_prefix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each URL key to its longest prefix rule. The stack only holds prefixes of one key, so it stays small."""
    open_rules: list[tuple[int, bytes, str, str]] = []
    for batch in batches:
        matched_indices, rules, actions = [], [], []
        columns = (
            batch[name].to_pylist()
            for name in (SEGMENT, "key", "event", "rule", "action")
        )
        for row_index, (segment, key, event, rule, action) in enumerate(zip(*columns)):
            while open_rules and not (
                open_rules[-1][0] == segment and key.startswith(open_rules[-1][1])
            ):
                open_rules.pop()
            if event == _OPEN:
                open_rules.append((segment, key, rule, action))
            elif open_rules:
                matched_indices.append(row_index)
                rules.append(open_rules[-1][2])
                actions.append(open_rules[-1][3])
        if matched_indices:
            matched = batch.select(["host", "path", "depth"]).take(matched_indices)
            yield matched.append_column("rule", pa.array(rules)).append_column(
                "action", pa.array(actions)
            )


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _reversed_host_labels(host: str) -> str:
    return f"reverse(split({host}, '[.]'))"


def _prefix_key(labels: str) -> str:
    """Return SQL for the sort key. Hosts never contain a slash, so it delimits the host even if the path is empty."""
    return f"binary(concat(array_join({labels}, '.'), '/', path))"
