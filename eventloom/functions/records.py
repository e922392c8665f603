"""Column functions over analytics JSON records, parsed once into a variant.

A record is parsed with ``try_parse_json``; every field read afterwards works on
the binary variant. Flattening a whole record for ``event_parameters`` keeps
document order (a later leaf wins a path collision) and numbers as they are written,
neither of which a variant records, so it scans the record text in an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_record(text: Column) -> Column:
    """Variant of JSON text, or null when the text is not valid JSON.

    The parser ignores what follows a complete value. So the text is read as the first of
    two elements of an array: with anything behind it, the second one is not the mark.
    """
    pair = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))))
    exact = lambda v: (F.try_variant_get(v, "$[1]", "string") == "end") & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.get(F.transform(pair, lambda v: F.when(exact(v), F.try_variant_get(v, "$[0]", "variant"))), 0)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its top level is an object."""
    return parsed.isNotNull() & text.rlike(r"^[ \t\r\n]*\{")


def variant_field(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, path, "variant")


def variant_type(value: Column) -> Column:
    """Type name of a scalar variant, such as STRING, BIGINT or VOID; null when absent."""
    return F.schema_of_variant(value)


def json_string_field(parsed: Column, path: str) -> Column:
    """The field's value when it is a JSON string; null when absent, null or another type."""
    value = variant_field(parsed, path)
    return F.when(variant_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_text_field(parsed: Column, path: str) -> Column:
    """The field read as text: strings as they are, numbers and booleans spelled out."""
    return F.try_variant_get(parsed, path, "string")


def event_micros(parsed: Column) -> Column:
    """event_timestamp in epoch microseconds when it is a JSON integer or a digit string.

    Missing, null, empty, fraction or exponent text and any other value give null.
    """
    value = variant_field(parsed, "$.event_timestamp")
    kind = variant_type(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
            .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))


# Tokens of valid JSON: a string, a bracket or separator, or a bare number or word.
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{},:]|[^\[\]{},:"\s]+', re.DOTALL)


def _object_once(pairs: list[tuple[str, object]]) -> dict[str, object]:
    """An object without repeated keys."""
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated key")
    return found


# Numbers stay as they are written, as bytes to tell them from strings.
_PLAIN = json.JSONDecoder(object_pairs_hook=_object_once, parse_int=str.encode, parse_float=str.encode, parse_constant=str.encode)
_WORDS = {None: "null", True: "true", False: "false"}


def _add_leaves(value: object, path: str | None, leaves: dict[str, str]) -> None:
    kind = type(value)
    if kind is dict or kind is list:
        prefix = path + "_" if path is not None else ""
        for key, inner in value.items() if kind is dict else enumerate(value):
            _add_leaves(inner, f"{prefix}{key}", leaves)
    else:
        leaves[path or ""] = f'"{value}"' if kind is str else value.decode() if kind is bytes else _WORDS[value]


def leaf_texts(text: str) -> dict[str, str]:
    """Path and source text of every leaf of a valid JSON document (see ``_scanned_leaves``).

    Without escapes a string is written as it reads, so the standard parser will do; texts with
    escapes, repeated keys or very deep nesting are scanned token by token.
    """
    if "\\" not in text:
        leaves: dict[str, str] = {}
        try:
            _add_leaves(_PLAIN.decode(text), None, leaves)
            return leaves
        except (ValueError, RecursionError):
            pass
    return _scanned_leaves(text)


def _scanned_leaves(text: str) -> dict[str, str]:
    """Path and source text of every leaf of a valid JSON document, in document order.

    Object keys and 0-based array positions are joined with '_'; empty objects and arrays have no
    leaf, and a top-level scalar has the path ''. The last leaf of a path counts, and of a
    repeated key of one object only the last value. Leaves are copied as written, so no number
    is rounded; nesting is tracked in a list, so its depth has no limit.
    """
    leaves: list[tuple[str, str] | None] = []
    opened: list[dict] = []  # per open container: label of its current value, and where each key's leaves begin and end
    key = None
    for token in _TOKEN.findall(text):
        inside = opened[-1] if opened else None
        if token == ":":
            inside["label"], key = key, None
            for i in range(*inside["spans"].get(inside["label"], (0, 0))):
                leaves[i] = None
            inside["from"] = len(leaves)
        elif token in ("{", "["):
            opened.append({"label": 0 if token == "[" else None, "spans": {}, "from": len(leaves)})
        elif token in (",", "}", "]"):
            if isinstance(inside["label"], str):
                inside["spans"][inside["label"]] = (inside["from"], len(leaves))
                inside["label"] = None
            elif token == ",":
                inside["label"] += 1
            if token != ",":
                opened.pop()
        elif inside is not None and inside["label"] is None:
            key = json.loads(token)
        else:
            leaves.append(("_".join(str(c["label"]) for c in opened), token))
    return dict(leaf for leaf in leaves if leaf is not None)


@lru_cache(maxsize=1 << 16)
def _quoted(key: str) -> str:
    """A key as JSON text; half of a surrogate pair stays an escape."""
    text = json.dumps(key, ensure_ascii=False)
    return text if text.isascii() or not any("\ud800" <= c <= "\udfff" for c in text) else json.dumps(key)


def _flattened_text(text: str | None) -> str | None:
    if text is None:
        return None
    return "{" + ",".join(f"{_quoted(path)}:{leaf}" for path, leaf in sorted(leaf_texts(text).items())) + "}"


def _flatten_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_flattened_text, na_action="ignore")


def flattened_record(text: Column) -> Column:
    """JSON object text of each record flattened (keys sorted, compact), for valid JSON
    text. A pandas UDF over Arrow batches of records."""
    return F.pandas_udf(_flatten_batch, "string")(text)


def flattened_json(parsed_col: str, text_col: str = "record") -> Column:
    """The flattened record as JSON object text, for records that parsed."""
    return flattened_record(F.when(F.col(parsed_col).isNotNull(), F.col(text_col)))
