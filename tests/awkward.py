"""Small edge-case test tables. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import product

# Two regions share an index, one index is negative, and the names need quoting in CSV and JSON.
REGIONS = {"NORTH": 2, "NORTH-1": 2, 'Ö, "OST"': -3, "STRASSE": 7}
TIME_SLOTS = [
    (hour, day, month)
    for month, day, hour in product(range(1, 13), range(1, 8), range(24))
]

START = datetime(2024, 9, 29)
# This hour does not exist in the time zone of the test session.
DST_GAP_HOUR = datetime(2024, 3, 10, 2)


def make_lookup_key(slot, region):
    return "-".join(map(str, [*slot, region]))


def body(hour="14", day="3", month="7", region='"NORTH"', extra=""):
    return f'{{"hour":{hour},"day":{day},"month":{month},"region":{region}{extra}}}'


EDGE_CASE_VALUES = [
    *(
        "0",
        "-0",
        "-0.0",
        "1",
        "7",
        "12",
        "13",
        "23",
        "24",
        "-1",
        "5.0",
        "1e1",
        "50E-1",
        "0.5",
    ),
    *(
        "5.000000000000000000001",
        "1e-400",
        "1e400",
        "1e30",
        "4294967301",
        "9" * 400,
        "9" * 1200,
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "+INF",
        "-INF",
        "nan",
        "+5",
        "05",
        "5.",
        ".5",
    ),
    *(
        "true",
        "false",
        "null",
        "True",
        '"5"',
        '""',
        '"NaN"',
        '"true"',
        '"s"',
        "'5'",
        '"[1]"',
    ),
    *("[]", "[5]", "[5,]", "{}", '{"a":1,"a":2}', '{"hour":5}', '[{"a":[{"b":"}"}]}]'),
]
EDGE_CASE_REGION_NAMES = [
    *(
        "north",
        " north\t",
        "\x1fNORTH\x85",
        "\N{IDEOGRAPHIC SPACE}straße\xa0",
        'ö, "ost"',
    ),
    *(
        "NORTH-1",
        "NOR TH",
        "NORTH\N{ZERO WIDTH SPACE}",
        "",
        "hour",
        "+INF",
        "a\\",
        "SOUTH",
    ),
]
REQUEST_BODIES = [
    *(
        body(**{name: value})
        for name in ("hour", "day", "month", "region")
        for value in EDGE_CASE_VALUES
    ),
    *(body(extra=f',"note":{value}') for value in EDGE_CASE_VALUES),
    *(body(region=json.dumps(name)) for name in EDGE_CASE_REGION_NAMES),
    *(
        body(region=json.dumps(name, ensure_ascii=False))
        for name in EDGE_CASE_REGION_NAMES
    ),
    *(
        body() + suffix
        for suffix in (" \r\n\t", " x", "]", "] tail", "}", ",", "{}", ',"x":1}', "\f")
    ),
    *(
        prefix + body()
        for prefix in (" \n", "[", "\N{ZERO WIDTH NO-BREAK SPACE}", "{}", "//\n")
    ),
    *(body()[:length] for length in range(len(body()))),
    *(
        None,
        "null",
        "17",
        "[]",
        f"[{body()}]",
        json.dumps(body()),
        "{}",
        " { } ",
        "{,}",
    ),
    "14-3-7-NORTH",
    body(extra=","),
    body(extra=',"_seal":"intact"} {'),
    body(extra=',"_corrupt":"x","_seal":5'),
    body(extra=',"hour":3,"region":"strasse"'),
    body(extra=',"day":null'),
    body(hour="99", extra=',"hour":0'),
    body(hour="true", day="0.5", month="13", region="5"),
    body(region='"NORTH\t"'),
    body(region='"NORTH\t'),
    body(region='"NORTH\\x"'),
    body(extra=',"note":"' + 'a\\"\\\\' * 20_000 + '"'),
    body().replace('"hour"', '"Hour"'),
    body().replace('"hour"', f'"\\u{ord("h"):04x}our"'),
    body().replace(":", " : "),
    json.dumps(json.loads(body())),
    json.dumps(json.loads(body()), indent=2) + "\n",
    json.dumps(json.loads(body()), sort_keys=True, separators=(",", ":")),
    json.dumps(json.loads(body("14.0", "3.0", "7.0"))),
    *(body(hour=str(hour), day="1", month="1") for hour in range(8)),
]


def _make_request_rows():
    rows = []
    for i, text in enumerate(REQUEST_BODIES * 2):
        received_at = START + timedelta(minutes=10 * (i * 37 % 600))
        sent_at = [received_at, None, received_at - timedelta(hours=1), DST_GAP_HOUR][
            i % 4
        ]
        rows.append((i, [None, 1, 1, 2, 3][i % 5], sent_at, received_at, text))
    return rows + rows[::7]


def _make_reading_rows():
    rng, rows = random.Random(1), []

    def add_reading(meter_id, ts, region, energy, delay=timedelta(hours=1)):
        rows.append((len(rows), meter_id, ts, region, energy, (ts or START) + delay))

    region_variants = [*REGIONS, "north ", "Straße", "NOWHERE", "", None]
    for _ in range(900):
        ts = datetime(2023, 10, 1) + timedelta(minutes=30 * rng.randrange(22_000))
        energy = rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -5.0, *[50.0] * 6]
        )
        energy = energy if rng.random() < 0.3 else round(rng.gauss(40 + ts.hour, 9), 2)
        add_reading(
            rng.choice([None, 1, 2, 3]), ts, rng.choice(region_variants), energy
        )
    add_reading(1, None, "NORTH", 1.0)

    # Two runs of deviating hours that a very late reading merges across the DST gap.
    for hours in (-3, -2, -1, 1, 2, 4, 5):
        add_reading(9, DST_GAP_HOUR + timedelta(hours=hours), "NORTH", 900.0)
    add_reading(
        9, DST_GAP_HOUR + timedelta(minutes=20), "STRASSE", 900.0, timedelta(days=280)
    )
    for hours in range(3):
        add_reading(6, DST_GAP_HOUR + timedelta(hours=hours), "NORTH", 900.0)
    # Revised readings: a later invalid revision, and two with the same arrival time.
    add_reading(8, START, "NORTH", 10.0)
    add_reading(8, START, "NOWHERE", math.nan, timedelta(days=60))
    add_reading(7, START, "NORTH", 20.0)
    add_reading(7, START, "NORTH", 20.0)
    return rows + rows[::11]


def _make_lookup_entry_rows():
    grid = [
        (make_lookup_key(slot, region), 30.0 + slot[0])
        for region in REGIONS
        for slot in TIME_SLOTS
    ]
    updates = [
        *(("1-1-1-NORTH", None), ("2-1-1-NORTH", 0.0), ("3-1-1-NORTH", -4.5)),
        *(("4-1-1-NORTH", None), ("4-1-1-NORTH", 8.0)),
        *(("00-1-1-NORTH", 1.0), ("0-1-1-north", 1.0), ("24-1-1-NORTH", 1.0)),
        *(("", None), ("", None)),
    ]
    return [
        (entry_no, *entry) for entry_no, entry in enumerate(grid[1:-700] + updates)
    ][::-1]


def _make_tree_nodes(model_id, tree_no, weight, subtree, node_no=0):
    """Flatten a tree into node rows with non-contiguous node numbers.

    ``subtree`` is a leaf value or a (feature, threshold, left, right) tuple.
    """
    common_fields = (model_id, tree_no, node_no, weight)
    if not isinstance(subtree, tuple):
        return [(*common_fields, -1, 0.0, -1, -1, subtree, -1.0, 5)]
    feature, threshold, left, right = subtree
    left_no = 3 * node_no + 2
    right_no = 3 * node_no + 1
    return [
        (*common_fields, feature, threshold, left_no, right_no, 0.0, 2.5 + node_no, 10),
        *_make_tree_nodes(model_id, tree_no, weight, left, left_no),
        *_make_tree_nodes(model_id, tree_no, weight, right, right_no),
    ]


def _make_model_node_rows():
    first_tree = (
        0,
        11.0,
        (3, 2.0, 20.03125, 31.00015),
        (2, 6.5, (1, 1.5, -3.0, 55.5), 61.7),
    )
    second_tree = (3, -0.5, 4.0, (0, 17.5, 0.0, (0, 30.0, -7.3, 99.0)))
    return [
        *(
            node
            for model_id in (4, 5)
            for node in _make_tree_nodes(model_id, 0, 1.0, first_tree)
        ),
        *(
            node
            for model_id in (4, 5)
            for node in _make_tree_nodes(model_id, 3, 0.1, second_tree)
        ),
        *_make_tree_nodes(1, 0, 1.0, 48.0),
        *_make_tree_nodes(2, 1, 0.5, second_tree),
    ]


def make_release_document(regions=("NORTH",), shift=0.0, skip=0, more="", **fields):
    """Build release JSON for ``regions``.

    The first ``skip`` predictions are omitted, and the raw text ``more`` is appended to the rest.
    """
    manifest = {
        "regions": list(regions),
        "region_index": dict.fromkeys(regions, 0),
        **fields,
    }
    values = {
        make_lookup_key(slot, region): slot[0] + shift
        for region in regions
        for slot in TIME_SLOTS
    }
    predictions = json.dumps(dict(list(values.items())[skip:]))
    return json.dumps(manifest)[:-1] + f', "predictions": {predictions[:-1]}{more}}}}}'


def _make_release_rows():
    edge_case_entries = (
        ',"14-3-7-NORTH":"5","1-1-1-NORTH":true,"2-1-1-NORTH":[1],"3-1-1-NORTH":{"a":1,"a":2}'
        ',"4-1-1-NORTH":NaN,"5-1-1-NORTH":1e400,"6-1-1-NORTH":null,"6-1-1-NORTH":7,"6-1-1-NORTH":8'
    )
    invalid_keys = ',"":1,"5-6-3-":2,"5-6-3":3,"05-6-3-NORTH":4,"24-1-1-A":5,"1-1-1-a-\\n":-Infinity'
    texts = [
        make_release_document(REGIONS, features=["b", "a"]),
        make_release_document(shift=0.5, more=edge_case_entries, features=["hour", 1]),
        make_release_document(skip=3, more=invalid_keys, features=[]),
        make_release_document(["north", ""], features="hour"),
        make_release_document(
            ["STRASSE"], 1.0, region_index={"STRASSE": "x", "NORTH": None}
        ),
        make_release_document(["STRASSE"], 2.0, region_index=["STRASSE"]),
        make_release_document(["STRASSE"], 3.0).replace(
            '["STRASSE"]', '["Z", 5, "Ö", "A", "Z"]'
        ),
        make_release_document(["NORTH-1"], 4.0).replace('["NORTH-1"]', '"NORTH-1"'),
        make_release_document(shift=5.0, more=',"0-1-1-NORTH":5.0'),
        json.dumps(
            json.loads(make_release_document(["NORTH", "STRASSE"], 6.0)), indent=1
        )
        + "\n",
        '{"predictions": {}}',
        '{"predictions": 5, "predictions": {"14-3-7-NORTH": 9}, "region_index": {"NORTH": 1}}',
        '{"predictions": {"14-3-7-NORTH": 9}, "predictions": []}',
        '{"predictions": "{}"}',
        *(
            None,
            "",
            "{}",
            "[]",
            make_release_document()[:-1],
            make_release_document() + "]",
            make_release_document(more=","),
        ),
    ]
    hour_offsets = [5, 12, 20, 28, 28, 36, 44, 52, 60, 68, 76, 84, *range(6, 60, 6)]
    return [
        ((i * 8) % 23, START + timedelta(hours=offset), text)
        for i, (offset, text) in enumerate(zip(hour_offsets, texts, strict=True))
    ]


MAPPING_TEXTS = [
    *(
        '{" north ": 3}',
        '\n{"north": 1,\n"NORTH": 2}\n',
        '{"A": -1, "SOUTH": -1, "": 0}',
    ),
    *(
        '{"NORTH": 1, "north": 2, "NORTH": 3}',
        '{"NORTH": "x", "NORTH": 2}',
        '{"straße": -0}',
    ),
    *(
        '{"north": "x", "NORTH": 2}',
        '{"A": 2147483647, "B": -2147483648}',
        '{"A": 2147483648}',
    ),
    *(
        f'{{"A": 0, "B": {value}}}'
        for value in ("true", "1.0", "1e0", '"1"', "null", "[1]", "NaN")
    ),
    *(None, "", "{}", "[1]", '{"A": 1', '{"A": 1,}', '{"A": 1} x', "{'A': 1}"),
]

HEADER = "hour,day,month,region_index,region"
VALID_CSV_LINES = [
    *(
        "14,3,7,2,NORTH",
        "14,3,7,2,NORTH",
        '"1","2","3","-3","Ö, ""OST"""',
        "+01,007,12,7,STRASSE",
    ),
    *(
        "99,0,13,2,NORTH",
        "-2147483648,1,1,2147483647,north",
        "1,1,1,2, ",
        "31,1,1,3,NORTH",
    ),
]
MALFORMED_CSV_LINES = [
    *(
        "1,2,3,4",
        "1,2,3,4,A,B",
        "1,2,3,4,",
        '1,2,3,4,""',
        ",2,3,4,A",
        " 1,2,3,4,A",
        "1.0,2,3,4,A",
    ),
    *(
        "2147483648,2,3,4,A",
        "\N{ARABIC-INDIC DIGIT ONE},2,3,4,A",
        '1,2,3,4,"A',
        " ",
        HEADER,
    ),
]
FEATURE_TEXTS = [
    "\n".join([HEADER, *VALID_CSV_LINES, "", *MALFORMED_CSV_LINES]),
    "\r\n".join([HEADER, "", *VALID_CSV_LINES, ""]),
    *(None, "", HEADER, HEADER + "\n"),
    *(f"\n{HEADER}\n1,1,1,1,A", f"{HEADER},x\n1,1,1,1,A", "1,1,1,1,A"),
]

TABLES = {
    "predict_requests": _make_request_rows(),
    "load_readings": _make_reading_rows(),
    "load_regions": list(REGIONS.items()),
    "lookup_entries": _make_lookup_entry_rows(),
    "saved_models": [
        (1, datetime(2024, 1, 1), '{"numTrees": 1, "numFeatures": 4}'),
        (2, datetime(2024, 2, 1), '{"paramMap": {"numTrees": 1}, "numFeatures": 4}'),
        (3, datetime(2024, 9, 1), '{"numTrees": 0, "numFeatures": 4}'),
        (4, datetime(2024, 3, 1), '{"numTrees": 2.0, "numFeatures": 4}'),
        (5, datetime(2024, 3, 1), '{"numTrees": 2, "numFeatures": "4"}'),
        (6, datetime(2023, 1, 1), '{"numTrees": 2} x'),
    ],
    "model_nodes": _make_model_node_rows(),
    "lookup_documents": _make_release_rows(),
    "mapping_files": list(enumerate(MAPPING_TEXTS)),
    "feature_files": list(enumerate(FEATURE_TEXTS)),
    "model_folders": [],
    "model_files": [],
}
