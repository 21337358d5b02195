"""Values and bodies that are almost JSON, made up for the tests."""

from __future__ import annotations

import pytest

from keytally.schema import LOG_STRUCT, REQUEST_STRUCT
from keytally.sources import log, requests

NOT_OBJECTS = ["", "  ", '{"name":"a"}xyz', '{"name":"a"} {"name":"b"}', '{"name":"a"},{"name":"b"}', '{"name":"a"}]', "null", '""', '[{"name":"a"}]', "5"]


def landed(spark, values):
    return spark.createDataFrame([(i, 0, i, None, v, None) for i, v in enumerate(values)], LOG_STRUCT)


def test_values_that_are_not_one_object_are_listed(spark):
    good = ['{"name":"a"}', ' {"id": 1} ', "{}"]
    got = log.undecodable(landed(spark, [*NOT_OBJECTS, *good])).collect()
    assert sorted((r.seq, r.reason) for r in got) == [(i, "not_object") for i in range(len(NOT_OBJECTS))]


@pytest.mark.parametrize("value", NOT_OBJECTS[:4])
def test_such_values_fail_the_decode(spark, value):
    with pytest.raises(Exception, match="undecodable purchase record"):
        log.decode(landed(spark, [value])).collect()


def test_ids_keep_their_digits(spark):
    ids = ["1.50", "1E5", "12345678901234567890.10", "12345678901234567890", "-0.0", "7"]
    values = [f'{{"id":{i}}}' for i in ids] + ['{"id":"1.50"}', '{"id":"1.5","price":1}', '{"more":{"id":2},"id": 3.10}']
    got = [r.id for r in log.decode(landed(spark, values)).orderBy("seq").collect()]
    assert got == [*ids, "1.50", "1.5", "3.10"]


def test_bodies_are_refused_for_the_right_reason(spark):
    bodies = {
        '["{\\"name\\":\\"a\\",\\"price\\":5}"]': "not_object", '[""]': "not_object", '[{"name":"a"}]xyz': "malformed_json", "5]": "malformed_json",
        '{"name":"a"}': "not_array", "[null]": "null_element", "[[1]]": "not_object", '[{"price":"x"}]': "bad_field", "": "malformed_json",
    }
    accepted = ["[]", '[{"name":"a"}]', None]
    rows = [(i, None, b) for i, b in enumerate([*bodies, *accepted])]
    got = requests.refused(spark.createDataFrame(rows, REQUEST_STRUCT)).collect()
    assert {r.request_seq: r.reason for r in got} == dict(enumerate(bodies.values()))


def test_ids_in_requests_keep_their_digits(spark):
    ids = ["1.50", "1E5", "12345678901234567890.10", "12345678901234567890", "-0.0", "7"]
    body = ",".join([*(f'{{"id":{i}}}' for i in ids), '{"name":"\\"id\\": 1.50,","id" : 2.0 }'])
    got = requests.bound_elements(spark.createDataFrame([(1, None, f"[{body}]")], REQUEST_STRUCT)).orderBy("pos").collect()
    assert [r.id for r in got] == [*ids, "2.0"]
    assert got[-1].name == '"id": 1.50,'
