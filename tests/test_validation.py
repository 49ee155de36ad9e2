"""Test request validation against examples and Python's JSON decoder. All bodies are synthetic."""

import json
import math

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from loadcast import Bounds, Grid
from loadcast.grid import CALENDAR_COLS, CELL_COLS
from loadcast.operators.validation import (
    NOT_AN_OBJECT_ERROR,
    accepted_requests,
    diagnose_fields,
    parse_requests,
    validate_requests,
)
from tests import awkward
from tests.awkward import body
from tests.support import create_df

GRID = Grid.of({"NORTH": 1, "ÖST": 0, "STRASSE": 2})
UNKNOWN_REGION_ERROR = "region must be one of: NORTH, STRASSE, ÖST"

EXPECTED_OUTCOMES = {
    body(): (14, 3, 7, "NORTH"),
    body("0", "1", "1"): (0, 1, 1, "NORTH"),
    body("23", "7", "12", extra=',"x":1'): (23, 7, 12, "NORTH"),
    body("14.0", month="1e1", region='" straße "'): (14, 3, 10, "STRASSE"),
    body("-0.0", region='"\\töst \\n"'): (0, 3, 7, "ÖST"),
    body("99", extra=',"hour":2'): (2, 3, 7, "NORTH"),
    body(extra=',"seen":NaN,"text":"+INF"'): (14, 3, 7, "NORTH"),
    None: NOT_AN_OBJECT_ERROR,
    "{bad": NOT_AN_OBJECT_ERROR,
    "null": NOT_AN_OBJECT_ERROR,
    f"[{body()}]": NOT_AN_OBJECT_ERROR,
    body() + " x": NOT_AN_OBJECT_ERROR,
    body() + "] x": NOT_AN_OBJECT_ERROR,
    body(extra=',"seen":+INF'): NOT_AN_OBJECT_ERROR,
    "{}": "Missing required field(s): hour, day, month, region",
    '{"hour":99,"day":null,"month":7}': "Missing required field(s): day, region",
    body().replace("hour", "Hour"): "Missing required field(s): hour",
    body("false"): "hour must be an integer, not a boolean.",
    body("99.5"): "hour must be a whole number.",
    body("1e400"): "hour must be a whole number.",
    body("NaN"): "hour must be a whole number.",
    body('"14"'): "hour must be an integer.",
    body(day="[3]"): "day must be an integer.",
    body("24", "0", "13", "5"): "hour must be an integer between 0 and 23.",
    body("9" * 2000): "hour must be an integer between 0 and 23.",
    body(day="0"): "day must be an integer between 1 and 7.",
    body(month="13"): "month must be an integer between 1 and 12.",
    body(region="0"): "region must be a string.",
    body(region='""'): UNKNOWN_REGION_ERROR,
    body(region='"NOR TH"'): UNKNOWN_REGION_ERROR,
}


def create_requests_df(spark, bodies):
    return create_df(spark, [(text,) for text in bodies], "body STRING")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_returns_cell_or_first_error(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    rows = validate_requests(
        create_requests_df(spark, EXPECTED_OUTCOMES), GRID
    ).collect()
    assert {
        row.body: row.error or tuple(row[name] for name in CELL_COLS) for row in rows
    } == EXPECTED_OUTCOMES
    assert all(row[name] is None for row in rows if row.error for name in CELL_COLS)


def test_accepted_requests_excludes_invalid_requests(spark):
    accepted_rows = accepted_requests(
        create_requests_df(spark, EXPECTED_OUTCOMES), GRID
    ).collect()
    expected_cells = {
        text: cell
        for text, cell in EXPECTED_OUTCOMES.items()
        if isinstance(cell, tuple)
    }
    assert {row.body: row[1:] for row in accepted_rows} == expected_cells


def test_diagnose_fields_reports_every_invalid_field(spark):
    requests_df = create_requests_df(spark, [body("true", "0.5", "13", '" south"')])
    (row,) = diagnose_fields(requests_df, GRID).collect()
    faults = [row[f"{name}_fault"] for name in CELL_COLS]
    assert (faults, row.region) == (
        ["boolean", "not_whole", "out_of_range", "unknown"],
        "SOUTH",
    )


def test_bounds_and_body_column_are_configurable(spark):
    grid = Grid.of({"NORTH": 0}, Bounds(hour=(1, 48)))
    requests_df = create_df(
        spark, [(1, body("48")), (2, body("0"))], "id INT, payload STRING"
    )
    result_df = (
        validate_requests(requests_df, grid, "payload")
        .orderBy("id")
        .select("hour", "error")
    )
    assert result_df.collect() == [
        (48, None),
        (None, "hour must be an integer between 1 and 48."),
    ]


def test_region_is_trimmed_of_all_unicode_whitespace(spark):
    whitespace_chars = [char for char in map(chr, range(0x110000)) if char.isspace()]
    bodies = [
        body(region=json.dumps(f"{space}north{space}")) for space in whitespace_chars
    ]
    assert len(whitespace_chars) == 29
    assert accepted_requests(create_requests_df(spark, bodies), GRID).count() == 29


def assert_parsing_matches_json_loads(spark, bodies):
    kind_by_type = {
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
        type(None): None,
    }
    for row in parse_requests(create_requests_df(spark, bodies)).collect():
        try:
            decoded = json.loads(row.body or "")
        except ValueError:
            decoded = None
        assert row.is_object == isinstance(decoded, dict), row.body
        for name in CELL_COLS if row.is_object else ():
            value = decoded.get(name)
            assert row[f"{name}_kind"] == kind_by_type.get(
                type(value), "nested"
            ), row.body
            if name not in CALENDAR_COLS:
                assert row.region == (
                    value if isinstance(value, str) else None
                ), row.body
            elif isinstance(value, float) and not math.isfinite(value):
                assert math.isnan(row[name]), row.body
            elif row[f"{name}_kind"] == "number":
                assert row[name] == float(str(value)), row.body


def test_parsing_matches_json_loads_on_edge_cases(spark):
    assert_parsing_matches_json_loads(spark, awkward.REQUEST_BODIES)


_TEXT = st.text(st.sampled_from('s"\\{}[]:, \t+-INFö'), max_size=6)
_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-2, 25)
    | st.integers()
    | st.floats()
    | _TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_TEXT, children, max_size=2),
    max_leaves=4,
)
_BODIES = st.builds(
    json.dumps,
    st.dictionaries(
        st.sampled_from([*CELL_COLS, "_seal", "_corrupt"]) | _TEXT, _VALUES, max_size=6
    ),
    indent=st.sampled_from([None, 1]),
    ensure_ascii=st.booleans(),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    bodies=st.lists(_BODIES, min_size=40, max_size=40),
    rng=st.randoms(use_true_random=True),
)
def test_parsing_matches_json_loads_on_fuzzed_bodies(spark, bodies, rng):
    def mutate(text):
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            fragment = rng.choice(
                [*'"\\{}[]:,0.e+-\t ', "", "INF", '"_seal":"intact"}']
            )
            text = text[:pos] + fragment + text[pos + rng.choice([0, 1]) :]
        return text

    seeds = bodies + [body(), json.dumps(json.loads(body()))] * 10
    assert_parsing_matches_json_loads(
        spark, bodies + [mutate(text) for text in seeds * 40]
    )
