"""Request batches as received by the ingest endpoint.

A request is ``(request_seq, received_at, body)``; the body should be a JSON
array of purchase objects in client order.  A request is accepted when its
body is a JSON array with at least one element and every element binds.  A
bad request is refused whole, so none of its elements is published:

=================  =========================================================
``malformed_json``  the body is not valid JSON
``not_array``       valid JSON, but not an array
``null_element``    an element is ``null``
``not_object``      an element is neither null nor an object
``bad_field``       a present, non-null price or timestamp is not a finite
                    number or a string holding one (timestamp: an integer)
=================  =========================================================

Null bodies and empty arrays are skipped, not refused.

Everything is decided per request row with array higher-order functions
(``transform``/``exists``), so validation is narrow: no shuffle, no
explode-then-regroup.  The body is parsed once into element texts and each
element once into its five fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions import json as J
from keytally.functions.joins import join_hot
from keytally.functions.text import epoch_millis
from keytally.schema import DEFAULT_CURRENCY, PURCHASE_FIELDS, REQUEST_STRUCT
from keytally.session import spread_narrow_scan, work_root

MALFORMED_JSON = "malformed_json"
NOT_ARRAY = "not_array"
NULL_ELEMENT = "null_element"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"

ELEMENTS_AS_TEXT = "ARRAY<STRING>"

def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read request batches from Parquet (spread over the cores when the
    files give fewer splits than that)."""
    return spread_narrow_scan(spark.read.schema(REQUEST_STRUCT).parquet(path))


def _element_texts(body: Column) -> Column:
    """Element texts of a JSON array body; null unless the body is an array."""
    return F.from_json(J.keep_id_digits(body), ELEMENTS_AS_TEXT, J.STRICT_OPTIONS)


def _is_json(body: Column) -> Column:
    """True when ``body`` is one valid JSON value of any type and nothing else."""
    closed = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{J.END_FIELD}"]')), ELEMENTS_AS_TEXT, J.STRICT_OPTIONS)
    return F.coalesce((F.size(closed) == 2) & (F.get(closed, 1) == J.END_FIELD), F.lit(False))


def _holds_objects(body: Column) -> Column:
    """True when ``body`` is an array of nothing but objects and nulls.

    An element's text alone doesn't tell an object from a string that holds one.
    """
    closed = F.concat(F.lit("["), body, F.lit(f',[{{"{J.END_FIELD}":"x"}}]]'))
    return F.coalesce(F.size(F.from_json(closed, "ARRAY<ARRAY<MAP<STRING, STRING>>>", J.STRICT_OPTIONS)) == 2, F.lit(False))


def _element_ok(e: Column) -> Column:
    return J.price_ok(e["p"]) & J.timestamp_ok(e["p"])


def classify(requests: DataFrame) -> DataFrame:
    """Add ``elements`` (parsed elements, or null) and ``reason`` (refusal
    reason, or null when accepted) to each request; keep all columns."""
    texts = _element_texts(F.col("body"))
    parsed = F.transform(texts, lambda t: F.struct(t.alias("t"), J.parse_fields(t).alias("p")))
    with_elements = requests.withColumn("elements", parsed).withColumn("_json", _is_json(F.col("body")))
    elements = F.col("elements")
    reason = (
        F.when(F.col("body").isNull(), F.lit(None))
        .when(~F.col("_json"), F.lit(MALFORMED_JSON))
        .when(elements.isNull(), F.lit(NOT_ARRAY))
        .when(F.size(elements) == 0, F.lit(None))
        .when(F.exists(elements, lambda e: e["t"].isNull()), F.lit(NULL_ELEMENT))
        .when(~_holds_objects(F.col("body")), F.lit(NOT_OBJECT))
        .when(F.exists(elements, lambda e: ~_element_ok(e)), F.lit(BAD_FIELD))
    )
    return with_elements.withColumn("reason", reason.cast("string")).drop("_json")


# Selection below is written with generators (explode of an empty or null
# array yields no row) rather than filters: Catalyst pushes a filter through
# the projection that parses the bodies, which would parse every body twice
# and, for a narrow scan, before the rows are spread over the cores.


def _present(value: Column) -> Column:
    """Generator: one row holding ``value``, or no row when it is null."""
    return F.explode(F.filter(F.array(value), lambda v: v.isNotNull()))


def accepted_elements() -> Column:
    """On :func:`classify` output: the parsed elements of an accepted request,
    null otherwise (a non-empty array with no refusal reason)."""
    return F.when(F.col("reason").isNull() & (F.size("elements") > 0), F.col("elements"))


def refused(requests: DataFrame) -> DataFrame:
    """Requests with a non-null body that are refused, with the reason."""
    return classify(requests).select(
        "request_seq",
        _present(F.col("reason")).alias("reason"),
    )


def non_empty(requests: DataFrame) -> DataFrame:
    """Requests whose body is a JSON array with at least one element (null
    elements count); ``elements`` is the array length."""
    size = F.when(_is_json(F.col("body")), F.size(_element_texts(F.col("body")))).cast("int")
    return requests.select(
        "request_seq",
        _present(F.when(size > 0, size)).alias("elements"),
    )


def accepted(requests: DataFrame) -> DataFrame:
    """Accepted requests with their parsed elements."""
    return classify(requests).where(accepted_elements().isNotNull()).drop("reason")


def bind_element(e: Column, received_at: Column) -> list[Column]:
    """The five typed fields of one parsed element."""
    text, parsed = e["t"], e["p"]
    return [
        parsed["id"].alias("id"),
        parsed["name"].alias("name"),
        J.bind_price(parsed).alias("price"),
        J.bind_currency(parsed, text).alias("currency"),
        J.bind_timestamp(parsed, text, epoch_millis(received_at)).alias("timestamp"),
    ]


def bound_elements(requests: DataFrame) -> DataFrame:
    """One typed purchase per element of every accepted request.

    Columns ``request_seq, pos`` (0-based) and the five purchase fields;
    order is ``(request_seq, pos)``.  Absent timestamps take the request's
    ``received_at`` in epoch ms, so every element of one request gets the
    same stamp and replays are stable.
    """
    exploded = classify(requests).select(
        "request_seq", "received_at", F.posexplode(accepted_elements()).alias("pos", "e")
    )
    return exploded.select(
        "request_seq",
        F.col("pos").cast("int").alias("pos"),
        *bind_element(F.col("e"), F.col("received_at")),
    )


def as_published(elements: DataFrame) -> DataFrame:
    """Bound elements as they decode after a trip through the topic.

    Publishing omits null fields, so a null currency reads back as the
    default; a null id or name stays null.
    """
    return elements.withColumn("currency", F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY)))


def record_json() -> Column:
    """A bound element as the JSON value of its topic record, null fields left out."""
    return J.purchase_json(*map(F.col, PURCHASE_FIELDS), keep_nulls=False)


def unknown_fields(requests: DataFrame) -> DataFrame:
    """Top-level fields of accepted elements that the record type ignores.

    ``elements`` counts elements carrying the field, ``requests`` distinct
    requests.  Field names compare case-sensitively; nested fields are not
    counted.
    """
    known = F.array(*[F.lit(f) for f in PURCHASE_FIELDS])
    fields = (
        classify(requests)
        .select("request_seq", F.posexplode(accepted_elements()).alias("pos", "e"))
        .select("request_seq", "pos", F.explode(J.object_keys(F.col("e.t"))).alias("field"))
        .where(~F.array_contains(known, F.col("field")))
        .distinct()
    )
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_distinct("request_seq").alias("requests"),
    )


def resent(requests: DataFrame) -> DataFrame:
    """Accepted requests whose body repeats, byte for byte, an earlier one.

    Bodies are compared by (length, SHA-256) so that the shuffle carries a
    fixed-size digest instead of the body text; the first request of each
    body is not listed.  The digests are checkpointed (to the session's
    shared checkpoint folder) because both sides of the join read them, and
    the bodies should be parsed once.
    """
    work_root(requests.sparkSession)
    digests = classify(requests).select(
        "request_seq",
        _present(F.when(accepted_elements().isNotNull(), F.length("body"))).alias("_len"),
        F.sha2(F.col("body"), 256).alias("_digest"),
    ).checkpoint(eager=True)
    originals = digests.groupBy("_len", "_digest").agg(
        F.min("request_seq").alias("original_request_seq"), F.count("*").alias("_copies")
    ).where("_copies > 1")
    return (
        join_hot(digests, originals, ["_len", "_digest"], "request_seq")
        .where(F.col("request_seq") > F.col("original_request_seq"))
        .select("request_seq", "original_request_seq")
    )
