"""The versioned trade-event contract as Spark column expressions.

A trade event is a JSON object with seven fields:

==================  =====================================================
``schema_version``  absent (read as "1.0") or exactly the string "1.0"
``event_id``        non-empty string, kept verbatim (not trimmed)
``symbol``          non-empty string, kept verbatim
``event_type``      absent (read as "trade") or exactly the string "trade"
``price``           JSON number or string holding a finite decimal > 0
``quantity``        same rule as ``price``
``event_timestamp`` ISO-8601 date-time ('T' or space; no zone means UTC),
                    a YYYY-MM-DD date, or integer / digit-string epoch
                    seconds (milliseconds when the value exceeds 2e10)
==================  =====================================================

An explicit JSON ``null`` fails every field, including those with a default.
Unknown keys are ignored.  Storage holds price and quantity as
``decimal(18,8)``: the contract test runs on the exact value, then the value is
rounded half-up to 8 places, and a value that reaches 10^10 cannot be stored.

These rules are the default :class:`Contract`.  A caller may pass another one, with
its own rule for any field, to validation, ingest and the repair jobs.

All rules are plain column expressions, so validation is one narrow projection
(no shuffle, no Python) that runs the same in batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions import json as J

CONTRACT_VERSION = "1.0"
EVENT_TYPE = "trade"

# Field names of the trade contract, in wire order.
FIELDS = ("schema_version", "event_id", "symbol", "event_type", "price", "quantity", "event_timestamp")

# A finite decimal with optional sign, fraction and exponent, padded by spaces.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The mantissa of a decimal text holds a non-zero digit.
NONZERO_MANTISSA = r"^\s*\+?0*\.?0*[1-9]"
# ISO-8601 date, optionally with time (seconds and fraction optional) and zone.
# The sixth fraction digit is the last that is stored.
ISO_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(?:(?<=\.\d{6})\d+)?([Zz]|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?)?\z"
)
# The usual form, which a timestamp cast takes as it is: whole seconds or up to six digits more, and a zone.
# The first and last years are left out, as the zone may lead out of them.
USUAL_TIMESTAMP = r"^(?!000[01]|9999)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)\z"
DIGITS = r"^\d+\z"
# Epoch numbers above this are milliseconds, below it seconds.
EPOCH_MILLIS_ABOVE = 20_000_000_000
# Largest epoch value (milliseconds) whose date is still in year 9999.
EPOCH_MAX_MILLIS = 253_402_300_799_999

# Epoch micros of 0001-01-01 and 10000-01-01 (UTC): the datetime range.
_YEAR_1_MICROS = -62_135_596_800_000_000
_YEAR_10000_MICROS = 253_402_300_800_000_000

STORAGE_LIMIT = 10**10  # decimal(18,8) holds values below 10^10


def field_columns(obj: Column) -> list[tuple[str, Column]]:
    """Per contract field, its JSON type (``_k_<field>``) and text (``_s_<field>``).

    Selecting these as columns extracts each field from the parsed object
    once; the rules below then read plain columns.
    """
    out = []
    for f in FIELDS:
        out.append((f"_k_{f}", J.kind(J.field(obj, f))))
        out.append((f"_s_{f}", F.try_variant_get(obj, f"$.{f}", "string")))
    return out


def _is_string(kind: Column) -> Column:
    return kind == F.lit("STRING")


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _is_integer(kind: Column) -> Column:
    return (kind == F.lit("BIGINT")) | (kind.startswith("DECIMAL(") & kind.endswith(",0)"))


def positive_decimal_text(kind: Column, text: Column) -> Column:
    """Text of a string or number field when it holds a finite decimal > 0."""
    ok = (
        (_is_string(kind) | _is_number(kind))
        & text.rlike(DECIMAL_TEXT)
        & ~F.ltrim(text).startswith("-")
        & text.rlike(NONZERO_MANTISSA)
    )
    return F.when(ok, F.trim(text))


def storable_decimal(text: Column) -> Column:
    """Decimal text rounded half-up to ``decimal(18,8)``; null when it reaches 10^10."""
    return text.try_cast("decimal(18,8)")


def _iso_timestamp(text: Column) -> Column:
    date = F.regexp_extract(text, ISO_TIMESTAMP, 1)
    hm = F.regexp_extract(text, ISO_TIMESTAMP, 2)
    sec = F.regexp_extract(text, ISO_TIMESTAMP, 3)
    zone = F.upper(F.regexp_extract(text, ISO_TIMESTAMP, 4))
    normalized = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.lit("Z"),
    )
    # Offsets reach 23:59, more than a timestamp cast takes.
    minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.right(zone, F.lit(2)).try_cast("int")
    ahead = F.when(zone.isin("", "Z"), 0).when(zone.startswith("-"), -minutes).otherwise(minutes)
    micros = F.unix_micros(normalized.try_cast("timestamp")) - ahead.cast("long") * F.lit(60_000_000)
    in_years = micros.between(_YEAR_1_MICROS, _YEAR_10000_MICROS - 1)
    return F.when(text.rlike(ISO_TIMESTAMP) & in_years, F.timestamp_micros(micros))


def _epoch_timestamp(n: Column) -> Column:
    """Epoch seconds, or milliseconds above 2e10, as a timestamp (year 1 to 9999).

    The range test comes first so the multiplication can never overflow.
    """
    in_range = n.between(-EPOCH_MAX_MILLIS, EPOCH_MAX_MILLIS)
    millis = (n > F.lit(EPOCH_MILLIS_ABOVE)) | (n < F.lit(-EPOCH_MILLIS_ABOVE))
    micros = F.when(in_range & millis, n * F.lit(1000)).when(in_range, n * F.lit(1_000_000))
    ts = F.timestamp_micros(micros)
    return F.when(F.unix_micros(ts).between(_YEAR_1_MICROS, _YEAR_10000_MICROS - 1), ts)


def parse_event_timestamp(kind: Column, text: Column) -> Column:
    """Timestamp of an ``event_timestamp`` field, or null when it breaks the rule."""
    as_long = text.try_cast("long")
    return (
        F.when(_is_string(kind) & text.rlike(DIGITS), _epoch_timestamp(as_long))
        .when(_is_string(kind) & text.rlike(USUAL_TIMESTAMP), text.try_cast("timestamp"))
        .when(_is_string(kind), _iso_timestamp(text))
        .when(_is_integer(kind), _epoch_timestamp(as_long))
    )


@dataclass(frozen=True)
class ContractColumns:
    """Expressions over the ``_v_*`` value columns."""

    violations: Column  # array<string> of failed rule codes, empty when valid
    event_id: Column
    symbol: Column
    price: Column  # decimal(18,8), null when not storable
    quantity: Column
    event_timestamp: Column


@dataclass(frozen=True)
class TextRule:
    """A string of at least one character, taken verbatim unless ``cleaned`` changes it first.

    ``allowed`` lists the only values that pass; ``default`` stands for an absent field,
    which fails without one.
    """

    allowed: tuple[str, ...] | None = None
    default: str | None = None
    cleaned: Callable[[Column], Column] | None = None

    def value(self, kind: Column, text: Column) -> Column:
        own = text if self.cleaned is None else self.cleaned(text)
        passes = F.length(own) >= 1 if self.allowed is None else own.isin(*self.allowed)
        found = F.when(_is_string(kind) & passes, own)
        return found if self.default is None else F.when(kind.isNull(), F.lit(self.default)).otherwise(found)


@dataclass(frozen=True)
class DecimalRule:
    """A number, or a string that holds one, that is finite and greater than 0.

    ``below``, when given, is the first value that is too large.
    """

    below: int | None = None

    def value(self, kind: Column, text: Column) -> Column:
        found = positive_decimal_text(kind, text)
        return found if self.below is None else F.when(found.try_cast("double") < self.below, found)


@dataclass(frozen=True)
class TimeRule:
    """An event time in any of the accepted forms; ``since`` and ``until`` (UTC ISO texts) bound it, the end excluded."""

    since: str | None = None
    until: str | None = None

    def value(self, kind: Column, text: Column) -> Column:
        found = parse_event_timestamp(kind, text)
        for bound, passes in ((self.since, Column.__ge__), (self.until, Column.__lt__)):
            if bound is not None:
                found = F.when(passes(found, F.lit(f"{bound}Z").cast("timestamp")), found)
        return found


@dataclass(frozen=True)
class Contract:
    """One rule per field; each gives the field's value, or null when the field breaks it.

    Bronze holds trades only, so the event type has no rule of its own to change.
    """

    schema_version: TextRule = field(default=TextRule(allowed=(CONTRACT_VERSION,), default=CONTRACT_VERSION))
    event_id: TextRule = field(default=TextRule())
    symbol: TextRule = field(default=TextRule())
    price: DecimalRule = field(default=DecimalRule())
    quantity: DecimalRule = field(default=DecimalRule())
    event_timestamp: TimeRule = field(default=TimeRule())

    def rule(self, name: str) -> TextRule | DecimalRule | TimeRule:
        return TextRule(allowed=(EVENT_TYPE,), default=EVENT_TYPE) if name == "event_type" else getattr(self, name)


TRADE_CONTRACT = Contract()


def value_columns(contract: Contract = TRADE_CONTRACT) -> list[tuple[str, Column]]:
    """Per contract field, its value (``_v_<field>``) by the rules of ``contract``, over the columns made by :func:`field_columns`.

    Selecting these as columns applies each rule once.
    """
    return [(f"_v_{name}", contract.rule(name).value(F.col(f"_k_{name}"), F.col(f"_s_{name}"))) for name in FIELDS]


def contract_columns() -> ContractColumns:
    """Verdict on the values made by :func:`value_columns`."""
    values = {name: F.col(f"_v_{name}") for name in FIELDS}
    violations = F.array_compact(F.array(*[F.when(value.isNull(), F.lit(name)) for name, value in values.items()]))
    return ContractColumns(
        violations=violations,
        event_id=values["event_id"],
        symbol=values["symbol"],
        price=storable_decimal(values["price"]),
        quantity=storable_decimal(values["quantity"]),
        event_timestamp=values["event_timestamp"],
    )
