from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import NOON, to_multiset, frame
from twinsite.operators.timelines import as_of_join, aggregate_episodes, overlap_join

pytestmark = pytest.mark.usefixtures("everything_is_large")


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_equals_brute_force(spark, strictly_before):
    rng = Random(1)
    rows = [
        (row_id, rng.choice([1, 1, 2, 3, None]), rng.randrange(20))
        for row_id in range(120)
    ]
    events = [
        (rng.choice([1, 1, 2, None]), rng.randrange(2, 18), event_id)
        for event_id in range(80)
    ] * 2

    def find_previous_and_next(key, as_of):
        matching_events = [
            (ts, event_id)
            for event_key, ts, event_id in events
            if key is not None and event_key == key
        ]
        past_events = [
            event
            for event in matching_events
            if event[0] < as_of or (event[0] == as_of and not strictly_before)
        ]
        next_candidates = [
            event
            for event in matching_events
            if event not in past_events and event[1] > 40
        ]
        return max(past_events, default=None), min(next_candidates, default=None)

    joined_df = as_of_join(
        frame(spark, "number int, key int, at int", rows),
        frame(spark, "key int, ts int, event_id int", events),
        ["key"],
        "at",
        ["ts", "event_id"],
        "event",
        strictly_before=strictly_before,
        next_where="event_id > 40",
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, *find_previous_and_next(*row[1:])) for row in rows
    )


def test_episode_spans_partitions_until_next_good_event(spark):
    events_df = frame(
        spark,
        "place int, bad boolean",
        [(position, position not in (0, 50, 51)) for position in range(100)],
    )
    episodes_df = aggregate_episodes(
        events_df, [], ["place"], "bad", F.min("place"), count("*")
    )
    assert to_multiset(episodes_df) == to_multiset([((50,), 1, 49), (None, 52, 48)])


def test_overlap_join_equals_brute_force(spark):
    rng = Random(2)

    def generate_intervals():
        starts = (
            NOON + timedelta(seconds=rng.randrange(0, 3000, 10)) for _ in range(80)
        )
        durations = [0, 0.5, 10, 10, 50, 2000]
        return [
            (rng.randrange(2), start, start + timedelta(seconds=rng.choice(durations)))
            for start in starts
        ]

    left = generate_intervals()
    right = generate_intervals()
    pairs = (
        (left_key, a, b, c, d, min(b, d) - max(a, c))
        for left_key, a, b in left
        for right_key, c, d in right
        if left_key == right_key
    )
    joined_df = overlap_join(
        frame(spark, "key int, a timestamp_ntz, b timestamp_ntz", left),
        frame(spark, "key int, c timestamp_ntz, d timestamp_ntz", right),
        ["key"],
        ("a", "b"),
        ("c", "d"),
    )
    assert to_multiset(joined_df) == to_multiset(
        (*pair[:-1], pair[-1].total_seconds())
        for pair in pairs
        if pair[-1] > timedelta(0)
    )
