"""Column expressions for reading purchase JSON.

All of these stay inside Spark's JVM expressions (no Python per row).  A
record is parsed once with ``from_json`` into five text fields; JSON numbers
come back as their digits and JSON strings unescaped.  Telling an absent
field from an explicit ``null`` needs the object's key list, which is only
computed for the rare rows whose field parsed as null (``CASE WHEN``
evaluates its branches lazily).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytally.schema import DEFAULT_CURRENCY, PURCHASE_FIELDS

# Every purchase field is read as text first, then typed, so that a quoted
# number such as "30" is accepted and nothing is silently nulled by a type
# mismatch.
FIELDS_AS_TEXT = ", ".join(f"`{name}` STRING" for name in PURCHASE_FIELDS)

# Field that receives the text of anything that is not a strict JSON object:
# malformed text, arrays, bare scalars and the literal null.
NOT_OBJECT_FIELD = "_not_object"

# Strict JSON: no single quotes, no NaN/Infinity literals.
STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A JSON number, or a string holding one: optional sign, digits with an
# optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


# Closes the array that a value is wrapped in for parsing; no producer sends it.
END_FIELD = "_end_of_value"

# An id given as a number with a fraction or exponent, which the parser would
# rewrite (1.50 becomes 1.5).  A quote inside a JSON string is escaped, so this
# matches keys only.  The pattern starts with plain text, for which a regex engine
# searches fast.
REWRITTEN_ID = (
    r'"id"(?<!\\"id")(\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=\s*[,}])'
)


def keep_id_digits(json_text: Column) -> Column:
    """The JSON with such ids quoted, so that they are read as they were sent."""
    return F.regexp_replace(json_text, REWRITTEN_ID, '"id"$1"$2"')


def parse_fields(json_text: Column) -> Column:
    """Parse a JSON object into a struct of the five purchase fields as text.

    The struct's ``_not_object`` field holds the input when it is not a strict
    JSON object and nothing else; the five fields are then null.  The parser
    alone would accept an empty text and ignore what follows an object, so the
    value is parsed as the first of two elements, of which the second closes it.
    """
    element = f"ARRAY<STRUCT<{FIELDS_AS_TEXT}, `{END_FIELD}` STRING>>"
    closed = F.concat(F.lit("["), keep_id_digits(json_text), F.lit(f',{{"{END_FIELD}":"x"}}]'))

    def fields(parsed: Column) -> Column:
        value = F.get(parsed, 0)
        whole = (F.size(parsed) == 2) & value.isNotNull() & F.get(parsed, 1)[END_FIELD].isNotNull()
        ok = F.coalesce(whole, F.lit(False))
        return F.struct(
            *[F.when(ok, value[name]).alias(name) for name in PURCHASE_FIELDS],
            F.when(~ok, json_text).alias(NOT_OBJECT_FIELD),
        )

    return F.get(F.transform(F.array(F.from_json(closed, element, STRICT_OPTIONS)), fields), 0)


def is_object(parsed: Column) -> Column:
    """True when the parsed text was a strict JSON object."""
    return parsed[NOT_OBJECT_FIELD].isNull()


def object_keys(json_text: Column) -> Column:
    """Top-level keys of a JSON object; null for anything but a valid object."""
    return F.json_object_keys(json_text)


def has_key(json_text: Column, field: str) -> Column:
    """True when the JSON object carries ``field`` at top level, even as null."""
    return F.array_contains(object_keys(json_text), F.lit(field))


def finite_number(text: Column) -> Column:
    """The double held by ``text`` when it is a finite decimal number, else null."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def integer_number(text: Column) -> Column:
    """The BIGINT held by ``text`` when it is an integer in range, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def bind_currency(parsed: Column, json_text: Column) -> Column:
    """Currency as given; absent gives the default, explicit null stays null."""
    currency = parsed["currency"]
    return (
        F.when(currency.isNotNull(), currency)
        .when(has_key(json_text, "currency"), F.lit(None).cast("string"))
        .otherwise(F.lit(DEFAULT_CURRENCY))
    )


def bind_price(parsed: Column) -> Column:
    """Price as a double; absent or null gives 0.0, unparsable gives null."""
    text = parsed["price"]
    return F.when(text.isNull(), F.lit(0.0)).otherwise(finite_number(text))


def price_ok(parsed: Column) -> Column:
    """True unless a non-null price fails to read as a finite number."""
    text = parsed["price"]
    return text.isNull() | finite_number(text).isNotNull()


def bind_timestamp(parsed: Column, json_text: Column, when_absent: Column) -> Column:
    """Timestamp as BIGINT: absent gives ``when_absent``, explicit null gives 0."""
    text = parsed["timestamp"]
    return (
        F.when(text.isNotNull(), integer_number(text))
        .when(has_key(json_text, "timestamp"), F.lit(0).cast("bigint"))
        .otherwise(when_absent.cast("bigint"))
    )


def timestamp_ok(parsed: Column) -> Column:
    """True unless a non-null timestamp fails to read as an integer."""
    text = parsed["timestamp"]
    return text.isNull() | integer_number(text).isNotNull()


def purchase_json(
    id_: Column, name: Column, price: Column, currency: Column, timestamp: Column, keep_nulls: bool
) -> Column:
    """JSON object of the five fields.

    With ``keep_nulls`` every key is written (null as ``null``), as the HTTP
    answers do; without it null fields are omitted, as records published to
    the topic are.
    """
    body = F.struct(
        id_.alias("id"),
        name.alias("name"),
        price.alias("price"),
        currency.alias("currency"),
        timestamp.alias("timestamp"),
    )
    options = {"ignoreNullFields": "false"} if keep_nulls else {"ignoreNullFields": "true"}
    return F.to_json(body, options)
