"""JSON helpers built on Spark's VARIANT type.

Parsing happens once per message with ``try_parse_json``; fields are then read
with ``variant_get`` and typed with ``schema_of_variant``.  Everything stays in
JVM expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space that may surround a document.
_JSON_SPACE = "[ \\t\\r\\n]*"


def json_document(text: Column) -> Column:
    """Variant of the single JSON document in ``text``, or null.

    ``try_parse_json`` stops at the end of the first value and ignores what
    follows, so the text is wrapped in an array with a hash of itself as second element:
    whatever follows the first value makes the array invalid or puts another
    value there.  Either way the document is rejected.  Duplicate keys keep
    the last value when ``spark.sql.variant.allowDuplicateKeys`` is on (see
    :func:`tradelake.session.apply_required_settings`).
    """
    return sole_document(wrapped_document(text), text)


def wrapped_document(text: Column) -> Column:
    """Variant of the array that :func:`json_document` describes; as a column of its own it is parsed once."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def sole_document(wrapped: Column, text: Column) -> Column:
    """The document in an array by :func:`wrapped_document`, or null when the text holds anything else."""
    tail = F.xxhash64(text)
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "bigint") == tail,
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def starts_object(text: Column) -> Column:
    """True when the first non-space character of ``text`` opens an object."""
    return text.rlike("^" + _JSON_SPACE + "\\{")


def field(v: Column, name: str) -> Column:
    """Sub-variant of key ``name``; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """Type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; null when ``v`` is null."""
    return F.schema_of_variant(v)


def as_text(v: Column) -> Column:
    """String value of a variant: strings as they are, numbers as their text."""
    return F.try_variant_get(v, "$", "string")


def json_text(v: Column) -> Column:
    """Compact JSON text of a variant, strings quoted and escaped."""
    return F.to_json(v)


def type_name(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object or array."""
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    found = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.coalesce(found[F.regexp_extract(kind(v), "^[A-Z]+", 0)], F.lit("number"))
