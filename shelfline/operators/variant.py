"""Helpers for reading fields of parsed JSON (VARIANT) values.

Replies are parsed once with :func:`json_value`; a VARIANT keeps the
difference between an absent key (SQL NULL) and a JSON null (a variant
null), which the rejection rules and the attribute bags depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def json_value(text: str) -> Column:
    """The text as a JSON value; NULL unless the whole text is one value.

    ``try_parse_json`` ignores what follows the first value.  So the text is read as the first of two elements
    of an array whose second is the text's own hash: only if nothing in the text closes the array early, or
    adds an element, does the hash come second and last.  Text with an object that repeats a key is not
    taken as JSON either: which value was meant is unknown.
    """
    mark = F.xxhash64(F.col(text))
    both = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    first = lambda v: F.when((F.try_variant_get(v, "$[1]", "bigint") == mark) & F.variant_get(v, "$[2]", "variant").isNull(),
                             F.variant_get(v, "$[0]", "variant"))
    return F.get(F.transform(F.array(both), first), 0)


def is_object(v: Column) -> Column:
    """The variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str, type_: str) -> Column:
    """``v[key]`` cast to ``type_``; NULL when absent, JSON null or not castable."""
    return F.try_variant_get(v, f"$.{key}", type_)


def raw(v: Column, key: str) -> Column:
    """``v[key]`` as a variant: SQL NULL when absent, a variant null for JSON null."""
    return F.variant_get(v, f"$.{key}", "variant")


def has_key(v: Column, key: str) -> Column:
    """The object has ``key``; a JSON null value counts as present."""
    return raw(v, key).isNotNull()


def is_number(v: Column) -> Column:
    """The variant holds a JSON number."""
    return F.coalesce(F.schema_of_variant(v).rlike(NUMBER_TYPES), F.lit(False))


def missing_keys(v: Column, keys: list[str]) -> Column:
    """Sorted (code point order) array of ``keys`` absent from the object."""
    return F.array_compact(F.array(*[F.when(~has_key(v, k), F.lit(k)) for k in sorted(keys)]))


def json_bag(v: Column, keys: list[str]) -> Column:
    """JSON object text of the listed keys that are present, JSON nulls kept,
    apostrophes deleted from the whole text."""
    text = F.to_json(F.struct(*[raw(v, k).alias(k) for k in keys]))
    return F.translate(text, "'", "")


def json_text(v: Column, key: str) -> Column:
    """A nested value (object or array) as JSON text; NULL when absent or null."""
    r = raw(v, key)
    return F.when(r.isNotNull() & ~F.is_variant_null(r), F.to_json(r))
