"""Profile and compare arbitrarily nested JSON documents.

Spark has no expression that recurses to an unknown depth, so the trees are traversed in Python.
Few documents reach Python: the JVM validates each one and reduces it to its *shape* (its text with
the values blanked out), and a feed's documents share only a handful of shapes.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.documents import is_json, shape
from quotemill.session import register_module_by_value

register_module_by_value(__name__)

_TOKEN = re.compile(r'[\[\]{}]|"(?:[^"\\]++|\\.)*+"|[^\s,:\]}]++')
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_paths(
    documents: DataFrame, group_col: str, text: str, time_col: str
) -> DataFrame:
    """Return one row per ``group_col`` value, JSON ``path`` and JSON type (``kind``).

    Each row has the number of ``occurrences``, the number of ``documents`` containing one, and
    the ``first_seen`` and ``last_seen`` times. Malformed documents are skipped.
    """
    shapes = (
        documents.filter(is_json(text))
        .groupBy(group_col, F.expr(shape(text)).alias("shape"))
        .agg(
            F.count("*").alias("documents"),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )
    )
    count_paths_udf = F.udf(
        _count_paths,
        "array<struct<path:string, kind:string, times:bigint>>",
        useArrow=True,
    )
    return (
        shapes.select("*", F.inline(count_paths_udf("shape")))
        .groupBy(group_col, "path", "kind")
        .agg(
            F.sum(F.col("times") * F.col("documents")).alias("occurrences"),
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def count_leaf_differences(left: Column, right: Column) -> Column:
    """Count the paths at which two valid JSON strings differ, or return null if either is null.

    A leaf is a scalar or an empty container. A path counts if only one side has a leaf there, or
    the leaves differ in type or value. Literal formatting, whitespace and key order are ignored.
    """
    return F.udf(_count_differences, "bigint", useArrow=True)(left, right)


def _parse_json(text: str) -> Any:
    """Parse valid JSON with exact decimals, iteratively to avoid ``json``'s recursion limit."""
    stack: list[list] = [[]]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            items = stack.pop()
            stack[-1].append(
                items if token == "]" else dict(zip(items[::2], items[1::2]))
            )
        else:
            stack[-1].append(
                Decimal(token) if token[-1].isdigit() else json.loads(token)
            )
    return stack[0][0]


def _count_paths(text: str) -> list[tuple[str, str, int]]:
    """Count each (path, type) pair. Lone surrogates in keys cannot be stored and are replaced."""
    stack = [("$", _parse_json(text))]
    counts = Counter()
    while stack:
        path, value = stack.pop()
        counts[path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]] += 1
        for key, child in _children(value).items():
            stack.append(
                (f"{path}[]" if isinstance(key, int) else f"{path}.{key}", child)
            )
    return [(*value, count) for value, count in counts.items()]


def _count_differences(left: str | None, right: str | None) -> int | None:
    if left is None or right is None:
        return None
    stack = [(_parse_json(left), _parse_json(right))]
    count = 0
    while stack:
        nodes = stack.pop()
        child_maps = [_children(node) for node in nodes]
        left_leaf, right_leaf = (
            ... if children else node for node, children in zip(nodes, child_maps)
        )
        count += type(left_leaf) is not type(right_leaf) or left_leaf != right_leaf
        stack += [
            [side.get(key, ...) for side in child_maps]
            for key in child_maps[0].keys() | child_maps[1]
        ]
    return count


def _children(value: Any) -> dict:
    if isinstance(value, list):
        return dict(enumerate(value))
    return value if isinstance(value, dict) else {}
