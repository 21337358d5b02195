"""Ingest of request batches: refusals, skipping, binding and stamping."""

from __future__ import annotations

from keytally.sources import requests as R

from builders import T0, request_rows

T0_MS = int(T0.timestamp() * 1000)

# made-up request bodies, including deliberately broken ones
BODIES = [
    None,                                                     # 1 skipped
    "[]",                                                     # 2 skipped
    "[ \n ]",                                                 # 3 skipped
    '[{"id":1,"name":"a","price":30}',                        # 4 truncated
    '{"id":1,"name":"a"}',                                    # 5 single object
    '[{"id":1,"name":"a"},null]',                             # 6 null element
    '[{"id":1,"name":"a"},5]',                                # 7 scalar element
    '[{"name":"a","price":1e400}]',                           # 8 not finite
    '[{"name":"a","price":"12.5x"}]',                         # 9 not numeric
    '[{"name":"a","timestamp":1.5}]',                         # 10 not integral
    '[{"id":1,"name":"a","price":"30","x":{"y":1}},\n {"name":"b","currency":null,"timestamp":null}]',  # 11 ok
    '[{"id":"7","name":"c","price":2.5,"currency":"USD","timestamp":99}]',  # 12 ok
]


def test_refusal_reasons(spark):
    got = {(r.request_seq, r.reason) for r in R.refused(request_rows(spark, BODIES)).collect()}
    assert got == {
        (4, "malformed_json"), (5, "not_array"), (6, "null_element"), (7, "not_object"),
        (8, "bad_field"), (9, "bad_field"), (10, "bad_field"),
    }


def test_non_empty_batches(spark):
    got = {(r.request_seq, r.elements) for r in R.non_empty(request_rows(spark, BODIES)).collect()}
    assert got == {(6, 2), (7, 2), (8, 1), (9, 1), (10, 1), (11, 2), (12, 1)}


def test_bound_elements(spark):
    got = sorted(tuple(r) for r in R.bound_elements(request_rows(spark, BODIES)).collect())
    assert got == [
        (11, 0, "1", "a", 30.0, "RUR", T0_MS),
        (11, 1, None, "b", 0.0, None, 0),
        (12, 0, "7", "c", 2.5, "USD", 99),
    ]


def test_publishing_turns_null_currency_into_default(spark):
    got = {r.currency for r in R.as_published(R.bound_elements(request_rows(spark, BODIES))).collect()}
    assert got == {"RUR", "USD"}


def test_unknown_fields_are_top_level_only(spark):
    got = {tuple(r) for r in R.unknown_fields(request_rows(spark, BODIES)).collect()}
    assert got == {("x", 1, 1)}


def test_resent_bodies(spark):
    body = '[{"name":"a","price":1}]'
    spaced = '[{"name":"a", "price":1}]'
    rows = request_rows(spark, [body, spaced, body, body])
    got = {tuple(r) for r in R.resent(rows).collect()}
    assert got == {(3, 1), (4, 1)}
