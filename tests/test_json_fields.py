from collections import Counter
from datetime import datetime

from fleetspark.functions.json_fields import NUMBER, POINT, TEXT, TIME, with_json_fields
from fleetspark.operators.quality import profile_fields
from tests import brute_force
from tests.support import assert_rows, collection, get_executed_plan

TEXTS = brute_force.generate_edge_case_documents(6000)


def read(spark, field_type, values):
    """Parse each raw JSON value as `field_type` and return a raw-to-parsed mapping."""
    documents = collection(spark, [f'{{"v":{value}}}' for value in values])
    rows = sorted(with_json_fields(documents, {"v": field_type}).collect())
    return {value: row.v for value, row in zip(values, rows, strict=True)}


def test_text_preserves_number_formatting_and_rejects_arrays_and_objects(spark):
    expected = {
        '"M1 "': "M1 ",
        '""': "",
        "17": "17",
        "1.50": "1.50",
        "1e3": "1e3",
        "true": "true",
        '"[1]"': "[1]",
        "[1]": None,
        '{"a":"b"}': None,
        "null": None,
    }
    assert read(spark, TEXT, expected) == expected


def test_numbers_may_be_quoted_but_must_be_finite_decimals(spark):
    valid = {
        "1.5": 1.5,
        '"1.5"': 1.5,
        '"-2e3"': -2000.0,
        "1.97740e+02": 197.74,
        "7": 7.0,
    }
    invalid = [
        '"NaN"',
        '"Infinity"',
        "1e999",
        '"1,5"',
        '" 1"',
        '"1d"',
        '"0x10"',
        '""',
        "true",
        "[1]",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read(spark, NUMBER, expected) == expected


def test_timestamps_require_valid_date_and_time_zone(spark):
    expected = {
        '"2021-09-01T00:10:00.056Z"': datetime(2021, 9, 1, 0, 10, 0, 56000),
        '"2021-09-01T02:10:00+02:00"': datetime(2021, 9, 1, 0, 10),
        '"2021-08-31T19:10-0500"': datetime(2021, 9, 1, 0, 10),
        '"2021-09-01T00:10:00"': None,
        '"2021-02-30T00:10:00Z"': None,
        '"2021-09-01"': None,
        "1630454970096": None,
    }
    assert read(spark, TIME, expected) == expected


def test_points_require_two_or_three_numeric_coordinates(spark):
    expected = {
        '{"type":"Point","coordinates":[1,-2.5]}': (1.0, -2.5),
        '{"coordinates":[1,2,300],"type":"Point","crs":{"a":1}}': (1.0, 2.0),
        '{"type":"Point","coordinates":[1]}': None,
        '{"type":"Point","coordinates":[1,2,3,4]}': None,
        '{"type":"Point","coordinates":[1,2,null]}': None,
        '{"type":"Point","coordinates":["1","2"]}': None,
        '{"type":"point","coordinates":[1,2]}': None,
        '{"type":"Polygon","coordinates":[[[1,2],[3,4]]]}': None,
        '"{\\"type\\":\\"Point\\",\\"coordinates\\":[1,2]}"': None,
    }
    assert read(spark, POINT, expected) == expected


def test_invalid_field_does_not_affect_other_fields(spark):
    documents = collection(
        spark, [{"a": [1], "g": {"type": "Point", "coordinates": [1, 2]}}]
    )
    parsed = with_json_fields(documents, {"a": TEXT, "g": POINT}).select("a", "g.*")
    assert_rows(parsed, [(None, 1.0, 2.0)])


def test_edge_case_parsing_matches_python_reference(spark):
    rows = with_json_fields(
        collection(spark, TEXTS), {"a": TEXT, "b": NUMBER}
    ).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        fields = brute_force.load(row.json_document, brute_force.RawJsonNumber) or {}
        expected = brute_force.as_text(fields.get("a")), brute_force.as_number(
            fields.get("b")
        )
        assert (row.a, row.b) == expected, row.json_document


def test_edge_case_field_profile_matches_python_reference(spark):
    counts = Counter(
        (name, brute_force.type_name(value))
        for text in TEXTS
        for name, value in (
            brute_force.load(text, brute_force.RawJsonNumber) or {}
        ).items()
    )
    expected = [(*key, count, count / len(TEXTS)) for key, count in counts.items()]
    assert_rows(profile_fields(collection(spark, TEXTS)), expected)


def test_long_strings_are_not_truncated(spark):
    notes = 'a "quoted" line\n' * 100_000
    documents = collection(spark, [{"notes": notes, "b": "1.5"}])
    row = with_json_fields(documents, {"notes": TEXT, "b": NUMBER}).first()
    assert (row.notes, row.b) == (notes, 1.5)


def test_filter_on_parsed_field_does_not_reparse_json(spark):
    parsed = with_json_fields(collection(spark, [{"a": "x"}]), {"a": TEXT})
    filtered = parsed.where("a > 'a' AND a < 'z'")
    assert get_executed_plan(filtered).count("from_json") == get_executed_plan(
        parsed
    ).count("from_json")
