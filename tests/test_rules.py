"""Aggregation and decoding rules, each on a few hand-built records."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from keytally.operators import reduce
from keytally.sources import log as L

from builders import T0, log_rows, purchase

T0_MS = int(T0.timestamp() * 1000)


def totals(spark, values):
    return {tuple(r) for r in reduce.reduce_purchases(L.decode_distinct(log_rows(spark, values))).collect()}


def test_names_are_exact_strings(spark):
    values = [purchase(str(i), n, 1, "RUR", 1) for i, n in enumerate(["a", "A", "a ", "", "é", "é"])]
    assert {r[1] for r in totals(spark, values)} == {"a", "A", "a ", "", "é", "é"}


def test_first_is_not_min(spark):
    values = [purchase("9", "a", 1, "USD", 10), purchase("1", "a", 2, "EUR", 20)]
    assert totals(spark, values) == {("9", "a", 3.0, "USD", 20)}


def test_first_null_stays(spark):
    values = ['{"id":null,"name":"a","price":1,"currency":null,"timestamp":10}', purchase("2", "a", 2, "RUR", 20)]
    assert totals(spark, values) == {(None, "a", 3.0, None, 20)}


def test_last_timestamp_not_max(spark):
    values = [purchase("1", "a", 1, "RUR", 500), purchase("2", "a", 2, "RUR", 100)]
    assert totals(spark, values) == {("1", "a", 3.0, "RUR", 100)}


def test_refund_to_zero_keeps_row(spark):
    values = [purchase("1", "a", 5, "RUR", 1), purchase("2", "a", -5, "RUR", 2)]
    assert totals(spark, values) == {("1", "a", 0.0, "RUR", 2)}


def test_no_rounding(spark):
    values = [purchase("1", "a", 0.1, "RUR", 1), purchase("2", "a", 0.2, "RUR", 2)]
    assert totals(spark, values) == {("1", "a", 0.30000000000000004, "RUR", 2)}


def test_null_name_never_grouped(spark):
    values = [purchase("1", None, 5, "RUR", 1), '{"id":"2","price":1}']
    assert totals(spark, values) == set()


def test_redelivered_copy_counts_once_but_retry_counts_again(spark):
    one = log_rows(spark, [purchase("1", "a", 5, "RUR", 1)])
    retry = log_rows(spark, [purchase("1", "a", 5, "RUR", 1)], start_seq=1)
    log = one.unionByName(one).unionByName(retry)
    got = {tuple(r) for r in reduce.reduce_purchases(L.decode_distinct(log)).collect()}
    assert got == {("1", "a", 10.0, "RUR", 1)}


def decoded(spark, value):
    row = L.decode_distinct(log_rows(spark, [value])).collect()[0]
    return (row.id, row.name, row.price, row.currency, row.timestamp)


def test_absent_fields_take_defaults(spark):
    assert decoded(spark, '{"name":"a"}') == (None, "a", 0.0, "RUR", T0_MS)


def test_quoted_price_numeric_id_and_unknown_fields(spark):
    value = '{"id":1,"name":"a","price":"30","x":{"currency":null},"timestamp":7}'
    assert decoded(spark, value) == ("1", "a", 30.0, "RUR", 7)


def test_explicit_nulls_differ_from_absent(spark):
    value = '{"name":"a","price":null,"currency":null,"timestamp":null}'
    assert decoded(spark, value) == (None, "a", 0.0, None, 0)


def test_escapes_are_decoded_and_strings_kept(spark):
    value = '{"name":" caf\\u00e9 \\u0026 \\u003cx\\u003e ","price":3.1E7,"currency":" RUB","timestamp":1}'
    assert decoded(spark, value) == (None, " café & <x> ", 31000000.0, " RUB", 1)


@pytest.mark.parametrize(
    "value",
    [None, "{bad", "null", "[1,2]", '"text"', '{"price":"abc"}', '{"price":true}',
     '{"timestamp":1.5}', '{"timestamp":"x"}', '{"price":1e400}', "{'price':1}"],
)
def test_malformed_value_fails_the_job(spark, value):
    # made-up corrupted topic values
    log = log_rows(spark, ['{"name":"ok","price":1}', value])
    with pytest.raises((Py4JJavaError, PySparkException)):
        reduce.reduce_purchases(L.decode_distinct(log)).collect()


def test_malformed_value_fails_even_when_only_names_are_read(spark):
    log = log_rows(spark, ['{"name":"ok","price":1}', '{"name":"x","price":"abc"}'])
    with pytest.raises((Py4JJavaError, PySparkException)):
        reduce.count_by_key(L.decode_distinct(log)).collect()


def test_undecodable_report_reasons(spark):
    # made-up corrupted topic values
    values = [None, "{bad", "null", '{"price":"abc"}', '{"price":1,"timestamp":"1.5"}', '{"name":"fine"}']
    got = {(r.seq, r.reason) for r in L.undecodable(log_rows(spark, values)).collect()}
    assert got == {(0, "null_value"), (1, "not_object"), (2, "not_object"), (3, "bad_price"), (4, "bad_timestamp")}
