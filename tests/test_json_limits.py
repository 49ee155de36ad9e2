"""Tests for JSON far beyond the parser's key length and nesting limits. All data is synthetic."""

import json

import pytest

from loadcast import Grid
from loadcast.operators.documents import parse_documents
from loadcast.operators.regions import load_mappings
from loadcast.operators.validation import NOT_AN_OBJECT_ERROR, validate_requests
from tests.awkward import body
from tests.support import assert_same_rows, create_df

GRID = Grid.of({"NORTH": 0})
LONG_NAME = 'N"[' * 20_000
LONG_NAME_JSON = json.dumps(LONG_NAME)
DEEP_ARRAY = '[1, "]",' * 1100 + "2" + "]" * 1100
DEEP_OBJECT = '{"hour":' * 5000 + "[]" + ', "}": 1}' * 5000


def test_validate_requests_handles_long_keys_and_deep_nesting(spark):
    cases = [
        (body(extra=f",{LONG_NAME_JSON} : {LONG_NAME_JSON}"), None),
        (body(extra=f',"note":[{{{LONG_NAME_JSON}:{DEEP_ARRAY}}}]'), None),
        (body(DEEP_OBJECT, extra=',"hour":5'), None),
        (body(DEEP_ARRAY), "hour must be an integer."),
        (
            body(day=DEEP_OBJECT, extra=f",{LONG_NAME_JSON}:1"),
            "day must be an integer.",
        ),
        (body(month=f"{{{LONG_NAME_JSON}:1}}"), "month must be an integer."),
        (body(region=DEEP_ARRAY), "region must be a string."),
        (body(DEEP_ARRAY.replace("2", "2,")), NOT_AN_OBJECT_ERROR),
        (body(DEEP_ARRAY[:-1]), NOT_AN_OBJECT_ERROR),
        (body(extra=f",{LONG_NAME_JSON}"), NOT_AN_OBJECT_ERROR),
        (body(extra=f',"note":[{LONG_NAME_JSON}:1]'), NOT_AN_OBJECT_ERROR),
    ]
    requests_df = create_df(spark, cases, "body STRING, expected STRING")
    errors = validate_requests(requests_df, GRID).select("error", "expected").collect()
    assert [row.error for row in errors] == [row.expected for row in errors]


@pytest.mark.parametrize(
    ("members", "predictions", "repeated"),
    [
        (f'{LONG_NAME_JSON}: 0, "predictions": {{"a": 1}}', {"a": 1.0}, 0),
        (
            f'"predictions": {{"": 1, {LONG_NAME_JSON}: 2, "b": "k"}}',
            {"": 1.0, LONG_NAME: 2.0, "b": None},
            0,
        ),
        (
            f'"predictions": {{{LONG_NAME_JSON}: 2, "a": 1, {LONG_NAME_JSON}: 3}}',
            {"a": 1.0, LONG_NAME: 3.0},
            1,
        ),
        (f'"predictions": {{"a": {DEEP_ARRAY}, "b": 2}}', {"a": None, "b": 2.0}, 0),
    ],
    ids=["other member", "key", "repeated key", "deep value"],
)
def test_parse_documents_handles_long_keys_and_deep_nesting(
    spark, members, predictions, repeated
):
    text = f'{{"region_index": {{"NORTH": 0, {LONG_NAME_JSON}: 1}}, {members}}}'
    (row,) = parse_documents(create_df(spark, [(text,)], "json_text STRING")).collect()
    assert (row.fault, row.predictions, row.repeated_keys) == (
        None,
        predictions,
        repeated,
    )
    assert row.covered == ["NORTH", LONG_NAME]


def test_load_mappings_preserves_long_region_name(spark):
    files = [
        (1, f'{{"a": 1, {LONG_NAME_JSON}: 2, "": 3}}'),
        (2, f'{{"a": {DEEP_ARRAY}}}'),
    ]
    mappings_df = load_mappings(
        create_df(spark, files, "mapping_id INT, json_text STRING"), GRID
    )
    expected = [
        (1, name, index, False)
        for index, name in enumerate(("A", LONG_NAME, ""), start=1)
    ]
    assert_same_rows(mappings_df.collect(), [*expected, (2, "NORTH", 0, True)])
