import json
import re

import pytest
from pyspark.sql.functions import col

from fleetspark.functions.json_text import (
    compact,
    pretty,
    json_equals,
    to_single_line,
    unwrap_fields,
    wrap_fields,
)
from fleetspark.plans.fleet import documents_compact, documents_pretty
from fleetspark.schemas import BODY
from tests import brute_force
from tests.brute_force import load
from tests.support import collection, create_df, read_rows

VALID_TEXTS = [
    text
    for text in brute_force.generate_edge_case_documents(3000, seed=1)
    if load(text) is not None
]
WRAPPERS = {"_id": "$oid", "serviced": "$date"}


def apply_json_transform(spark, transform, texts=VALID_TEXTS):
    return collection(spark, texts).select(BODY, transform(col(BODY))).collect()


def blank_string_literals(text):
    return re.sub(r'"(?:[^"\\]|\\.)*"', '""', text)


def test_compact_preserves_value_and_removes_whitespace(spark):
    for before, after in apply_json_transform(spark, compact):
        assert load(after) == load(before)
        assert not re.search(r"\s", blank_string_literals(after))


def test_pretty_indents_each_member_by_nesting_depth(spark):
    for before, after in apply_json_transform(spark, pretty):
        assert load(after) == load(before)
        blanked = blank_string_literals(after)
        for key_match in re.finditer('"":', blanked):
            prefix = blanked[: key_match.start()]
            assert prefix.endswith(
                "\n" + "  " * (prefix.count("{") - prefix.count("}"))
            )


def test_pretty_layout(spark):
    document = {"a": 1, "b": {"c": None, "d": {}}}
    assert apply_json_transform(spark, pretty, [document])[0][1] == json.dumps(
        document, indent=2
    )


def test_only_top_level_strings_are_wrapped(spark):
    for before, after in apply_json_transform(
        spark, lambda body: wrap_fields(to_single_line(body), WRAPPERS)
    ):
        assert load(after) == brute_force.wrap_extended_json(
            load(before), WRAPPERS
        ), before
        assert not re.search("[\r\n]", after)


def test_only_top_level_wrappers_are_removed(spark):
    for before, after in apply_json_transform(spark, unwrap_fields):
        assert load(after) == brute_force.unwrap_extended_json(load(before)), before


def test_documents_are_compared_by_value(spark):
    # The truncated documents are synthetic test data.
    cases = [
        ('{"a":1,"b":{"x":1,"y":2}}', '{ "b": {"y":2,"x":1}, "a": 1 }', True),
        ('{"é":"é/"}', '{"\\u00e9":"\\u00E9\\/"}', True),
        ('{"a":[100,0,0.5,-12]}', '{"a":[1.0e2,-0.0,50E-2,-0.012e+3]}', True),
        ('{"a":10000000}', '{"a":1e7}', True),
        ('{"a":9007199254740993}', '{"a":9007199254740992}', False),
        ('{"a":[1,2]}', '{"a":[2,1]}', False),
        ('{"a":1}', '{"a":"1"}', False),
        ('{"a":1}', '{"a":-1}', False),
        ('{"a":true}', '{"a":"true"}', False),
        ('{"a":null}', "{}", False),
        ('{"a":1} x', '{"a":1}', False),
        ('{"a":', '{"a":', True),
        (None, "{}", False),
    ]
    pairs = create_df(spark, "a string, b string, expected boolean", cases)
    is_equal = json_equals(col("a"), col("b"))
    assert pairs.where(~is_equal.eqNullSafe(col("expected"))).collect() == []


@pytest.mark.parametrize("job", [documents_compact, documents_pretty])
def test_formatted_device_documents_match_stored_values(spark, data_dir, job):
    stored = {row["id"]: load(row[BODY]) for row in read_rows(data_dir, "devices")}
    rows = job(spark, data_dir).collect()
    assert {row.id: row.json_text and load(row.json_text) for row in rows} == stored
    assert all(
        row.field_count == (stored[row.id] and len(stored[row.id])) for row in rows
    )


def test_large_documents_round_trip_without_truncation(spark):
    ring = [[i, 0.5] for i in range(30_000)]
    text = json.dumps(
        {"shape": {"coordinates": [ring]}, "notes": '"\n' * 50_000, "_id": "last"}
    )

    def round_trip(body):
        return compact(unwrap_fields(wrap_fields(pretty(body), WRAPPERS)))

    ((_, after),) = apply_json_transform(spark, round_trip, [text])
    assert load(after) == load(text)
