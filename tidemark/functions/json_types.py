"""JSON value shapes and their Spark type, for inferring a feed's schema.

A shape is a small JSON-encodable tree: ``"bigint"``, ``"double"``,
``"boolean"``, ``"string"``, ``"null"``, ``["array", shape]`` or
``{"struct": {name: shape}}``. Merging follows the JSON reader's rules:
integers and fractions give double, arrays and objects merge element- and
field-wise, any other mix gives string, and a field only ever NULL is string.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

# Functions of this module run inside Python tasks; ship them by value so
# workers need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "\ufeff"  # byte-order mark some files start with


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def parse_object(line: str):
    """The line as a dict if it is one complete JSON object (one leading BOM ignored), else None.

    A repeated field keeps its last value; NaN and Infinity are not JSON.
    """
    if line is None:
        return None
    if line.startswith(BOM):
        line = line[1:]
    try:
        value = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def shape(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        elem = "null"
        for item in value:
            elem = merge(elem, shape(item))
        return ["array", elem]
    return {"struct": {k: shape(v) for k, v in value.items()}}


def merge(a, b):
    if a == "null":
        return b
    if b == "null" or a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, list) and isinstance(b, list):
        return ["array", merge(a[1], b[1])]
    if isinstance(a, dict) and isinstance(b, dict):
        fields = dict(a["struct"])
        for k, v in b["struct"].items():
            fields[k] = merge(fields.get(k, "null"), v)
        return {"struct": fields}
    return "string"


def spark_type(s) -> str:
    """Lower-case Spark type syntax of a merged shape (struct fields sorted by name)."""
    if s == "null":
        return "string"
    if isinstance(s, str):
        return s
    if isinstance(s, list):
        return f"array<{spark_type(s[1])}>"
    fields = ",".join(f"{k}:{spark_type(v)}" for k, v in sorted(s["struct"].items()))
    return f"struct<{fields}>"


def merged_type(shapes_json) -> str:
    """Spark type of a field from the distinct shapes (JSON-encoded) its values took."""
    acc = "null"
    for text in shapes_json:
        acc = merge(acc, json.loads(text))
    return spark_type(acc)
