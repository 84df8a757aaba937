"""Find out which fields a column of JSON texts holds, with which types and how often.

Tasks read the texts one by one and count what they find per batch; Spark adds up the counts.  A value's path
starts with ``$``; a field adds ``.`` and its name, a list element adds ``[]``.  Texts are held to the JSON standard
(RFC 8259): one that breaks it, or is empty, counts as malformed as a whole.  Nesting may have any depth, as neither
reading nor counting recurses.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\r"
TOKEN = re.compile(
    r"[ \t\n\r]*+(?:(?P<mark>[{}\[\],:])"
    r'|(?P<string>"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r"|(?P<decimal>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++))"
    r"|(?P<integer>-?(?:0|[1-9][0-9]*+))|(?P<boolean>true|false)|(?P<null>null))"
)


def _name(quoted: str) -> str:
    """A field's name; half a surrogate pair, which no text can store, becomes a replacement character."""
    if "\\" not in quoted:
        return quoted[1:-1]
    return json.loads(quoted).encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def json_shape(text: str) -> dict | list | str:
    """The text's objects and lists, with the type's name in place of every other value.

    Raises ``ValueError`` if the text is not exactly one JSON value.
    """
    top: list = []
    stack: list[dict | list] = [top]
    names: list[str] = [""]  # the field being read in each open object
    at, wanted = 0, "value"
    while token := TOKEN.match(text, at):
        at, kind = token.end(), token.lastgroup
        found, inside = token[kind], stack[-1]
        if wanted in ("name", "name or end") and kind == "string":
            names[-1], wanted = _name(found), "colon"
        elif wanted == "colon" and found == ":":
            wanted = "value"
        elif wanted in ("value", "value or end") and (kind != "mark" or found in "{["):
            value = kind if kind != "mark" else {} if found == "{" else []
            if isinstance(inside, dict):
                inside[names[-1]] = value
            else:
                inside.append(value)
            wanted = "next"
            if kind == "mark":
                stack.append(value)
                names.append("")
                wanted = "name or end" if found == "{" else "value or end"
        elif len(stack) > 1 and wanted in ("next", "name or end", "value or end") and found == ("}" if isinstance(inside, dict) else "]"):
            stack.pop()
            names.pop()
            wanted = "next"
        elif len(stack) > 1 and wanted == "next" and found == ",":
            wanted = "name" if isinstance(inside, dict) else "value"
        else:
            raise ValueError(f"{found} at {at} instead of {wanted}")
    if wanted != "next" or len(stack) > 1 or text[at:].strip(BLANKS):
        raise ValueError(f"broken at {at}")
    return top[0]


def json_values(text: str) -> Counter[tuple[str, str]]:
    """How many values of each ``(path, type)`` the text holds."""
    try:
        todo = [("$", json_shape(text))]
    except ValueError:
        return Counter({("$", "malformed"): 1})
    found: Counter[tuple[str, str]] = Counter()
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            todo.extend((f"{path}.{name}", inner) for name, inner in value.items())
        elif isinstance(value, list):
            todo.extend((f"{path}[]", inner) for inner in value)
        found[path, value if isinstance(value, str) else "object" if isinstance(value, dict) else "array"] += 1
    return found


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: Counter[tuple[str, str]] = Counter()
        values: Counter[tuple[str, str]] = Counter()
        for text in batch.column(0):
            found = json_values(text.as_py())
            rows.update(found.keys())
            values.update(found)
        columns = [[path for path, _ in rows], [kind for _, kind in rows], list(rows.values()), [values[key] for key in rows]]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["path", "type", "rows", "values"])


def profile_json(table: DataFrame, column: str = "props") -> DataFrame:
    """``path, type, rows, values`` over the distinct rows of ``table`` whose ``column`` is not null.

    ``rows`` counts the texts with such a value, ``values`` the values.
    """
    texts = table.distinct().where(F.col(column).isNotNull()).select(column)
    counts = texts.mapInArrow(_count, "path string, type string, rows long, values long")
    return counts.groupBy("path", "type").agg(F.sum("rows").alias("rows"), F.sum("values").alias("values"))
