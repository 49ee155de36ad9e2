"""Tests that compare each code path of the skew-resistant ordering operators with a plain sort."""

import math
import random
from datetime import timedelta
from fractions import Fraction

import pytest

from loadcast.operators import ordering
from loadcast.operators.ordering import as_of_join, exact_quantiles, latest_by, with_lag
from tests.awkward import DST_GAP_HOUR
from tests.support import assert_same_rows, create_df


def at(tick):
    """Map a tick to a timestamp, in microsecond-spaced clusters around the session's DST gap."""
    return DST_GAP_HOUR + timedelta(minutes=25 * (tick // 100 - 1), microseconds=tick)


@pytest.mark.parametrize(
    "max_spans", [1000, 4], ids=["short timeline", "long timeline"]
)
def test_as_of_join_matches_row_effective_at_event_time(spark, monkeypatch, max_spans):
    monkeypatch.setattr(ordering, "MAX_SPANS", max_spans)
    rng = random.Random(2)
    timeline = [
        (at(start), f"from {start}") for start in [500, *rng.sample(range(50, 499), 60)]
    ]
    events = [(event_id, at(rng.randrange(600))) for event_id in range(600)] + [
        (-1, at(500))
    ] * 300

    joined_df = as_of_join(
        create_df(spark, events, "id INT, at TIMESTAMP_NTZ"),
        "at",
        create_df(spark, timeline, "since TIMESTAMP_NTZ, label STRING"),
        "since",
    )

    expected = [
        (
            *event,
            *max((row for row in timeline if row[0] <= event[1]), default=(None, None)),
        )
        for event in events
    ]
    assert_same_rows(joined_df.select("id", "at", "since", "label").collect(), expected)


def test_with_lag_crosses_range_partition_boundaries(spark, configure):
    rows = [("hot" if n % 3 else f"cold {n % 7}", n // 50, n) for n in range(400)]
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = create_df(spark, rows[::-1], "name STRING, time INT, id INT")
    actual = with_lag(df, "name", ["time", "id"], "id", "previous").collect()

    last_id_by_name, expected = {}, []
    for name, time, row_id in rows:
        expected.append((name, time, row_id, last_id_by_name.get(name)))
        last_id_by_name[name] = row_id
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rows_per_sort", [10**6, 2], ids=["two passes", "many passes"])
def test_exact_quantiles_match_full_sort(spark, rows_per_sort):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 50) for _ in range(2000)],
        "crowded": [7.001, *(7 + rng.random() * 1e-11 for _ in range(999))],
        "tied": [0.0] * 500 + [-0.0] * 300 + [1e300, -1e300, 5e-324],
        "twenty": [float(i) for i in range(20)],
        "single": [-4.0],
    }
    quantiles = {
        "first": Fraction(1, 20),
        "middle": Fraction(1, 2),
        "last": Fraction(19, 20),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]

    actual_df = exact_quantiles(
        create_df(spark, rows, "region STRING, x DOUBLE"),
        "region",
        "x",
        quantiles,
        1000,
        rows_per_sort,
    )

    assert set(actual_df.collect()) == {
        (
            name,
            len(xs),
            *(sorted(xs)[math.ceil(q * len(xs)) - 1] for q in quantiles.values()),
        )
        for name, xs in groups.items()
    }


def test_latest_by_returns_entire_latest_row_per_key(spark):
    rows = [("a", 1, 9, 1.0), ("a", 2, 1, 2.0), ("a", 2, 3, None), ("b", 1, 1, 4.0)]
    df = create_df(spark, rows, "key STRING, time INT, id INT, value DOUBLE")
    assert_same_rows(latest_by(df, ["key"], ["time", "id"]).collect(), rows[2:])
