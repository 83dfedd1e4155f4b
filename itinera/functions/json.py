"""Reading fields from JSON payload text.

A payload is parsed once into a VARIANT with ``try_parse_json``; invalid or
truncated text becomes NULL, so every field read from it is NULL too. Field
types come from ``schema_of_variant``, which keeps JSON's own types: a number
is never confused with a string that spells one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_LAST = "~end~"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(payload: Column | str) -> Column:
    """VARIANT of the payload text, NULL when the text is NULL or not valid JSON.

    The parser ignores what follows a complete value. Read as the first of two
    items of an array, a text with anything after its value loses the second.
    """
    items = F.try_parse_json(F.concat(F.lit("["), _col(payload), F.lit(f',"{_LAST}"]')))
    whole = ((F.try_variant_get(items, F.lit("$[1]"), "string") == _LAST)
             & F.try_variant_get(items, F.lit("$[2]"), "variant").isNull())
    return F.when(whole, F.try_variant_get(items, F.lit("$[0]"), "variant"))


def json_field(variant: Column | str, path: Column | str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); NULL when absent. JSON null stays a VARIANT null."""
    p = F.lit(path) if isinstance(path, str) else path
    return F.try_variant_get(_col(variant), p, "variant")


def json_field_type(variant: Column | str, path: Column | str) -> Column:
    """JSON type name of the value at ``path``: STRING, BOOLEAN, VOID (null), OBJECT<..>, ARRAY<..> or a number type."""
    return F.schema_of_variant(json_field(variant, path))


def json_string(variant: Column | str, path: str) -> Column:
    """The content of a JSON string at ``path``; NULL for any other JSON type or when absent."""
    v = _col(variant)
    return F.when(json_field_type(v, path) == "STRING", F.try_variant_get(v, F.lit(path), "string"))


def json_scalar_text(variant: Column | str, path: str, payload: Column | str | None = None) -> Column:
    """A JSON scalar at ``path`` as text.

    Strings give their content, numbers their value as text, booleans
    ``true`` or ``false``. Objects, arrays, JSON null and absent fields give NULL,
    as does text that is not valid JSON. With ``payload`` (the source text),
    numbers keep the spelling a JSON reader gives them (``30.0`` for ``30.00``)
    rather than the normalized decimal.
    """
    v = _col(variant)
    kind = json_field_type(v, path)
    scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID"))
    text = F.try_variant_get(v, F.lit(path), "string") if payload is None else F.get_json_object(_col(payload), path)
    return F.when(scalar, text)


def is_json_object(variant: Column | str) -> Column:
    """TRUE when the parsed payload is a JSON object."""
    return F.coalesce(F.schema_of_variant(_col(variant)).startswith("OBJECT"), F.lit(False))
