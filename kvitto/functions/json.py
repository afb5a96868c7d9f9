"""JSON helpers for documents exported with ``$oid``/``$date`` wrappers.

Top-level values are read as raw text and converted afterwards, so a value
of the wrong shape is detected instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOOLEAN_TEXT = ("true", "false")


def is_json_object(body: Column) -> Column:
    """True when the text is one valid JSON object and nothing else.

    The text stands as the first of two values in an object whose second key is a digest
    of it. A text that closes that object itself can't know the key.
    """
    pair = F.from_json(F.concat(F.lit('{"":'), body, F.lit(',"'), F.md5(body), F.lit('":1}')), "map<string, string>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(pair) == 2) & F.map_contains_key(pair, F.md5(body))
    return F.coalesce(whole & F.ltrim(body, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def json_text(raw: Column, key: str) -> Column:
    """Raw text of one key of a JSON object held as text."""
    return F.from_json(raw, f"`{key}` string")[key]


# Compact wrapper texts as Spark re-serialises nested values; matching them
# with a pattern avoids a second JSON parse for the common shapes.
_PLAIN_OID = r'^\{"\$oid":"([0-9A-Za-z_-]*)"\}$'
_PLAIN_DATE = r'^\{"\$date":(-?[0-9]+)\}$'


def wrapped_oid(raw: Column) -> Column:
    """The ``$oid`` text of ``{"$oid": "..."}``; NULL if absent or not text."""
    plain = raw.rlike(_PLAIN_OID)
    is_text = raw.rlike(r'"\$oid"\s*:\s*"')
    return (F.when(plain, F.regexp_extract(raw, _PLAIN_OID, 1))
            .when(is_text, json_text(raw, "$oid")))


def wrapped_date(raw: Column) -> Column:
    """The raw ``$date`` text of ``{"$date": ms}``; NULL if the wrapper is absent."""
    return F.when(raw.rlike(_PLAIN_DATE), F.regexp_extract(raw, _PLAIN_DATE, 1)).otherwise(
        json_text(raw, "$date"))


def list_length(raw: Column) -> Column:
    """Number of elements of a JSON array held as text; NULL if not an array."""
    return F.json_array_length(raw)


def list_is_empty(raw: Column) -> Column:
    """True for an array with no elements, ``[]`` and ``[ ]`` alike."""
    return F.json_array_length(raw) == 0
