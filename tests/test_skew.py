"""The skew-proof operators give the plain operators' results, and really do spread a hot key."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NOON,
    to_multiset,
    frame,
    largest_partition_share,
    session_settings,
)
from twinsite.functions.times import timestamp_literal, add_seconds
from twinsite.operators.scans import Measure, Span, ordered_scan
from twinsite.operators.skew import (
    two_sided_salted_join,
    find_hot_key_hashes,
    mark_first,
    salted_join,
)
from twinsite.operators.timelines import overlap_join

STATIC_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(params=["plain", "spread"])
def either_route(request):
    if request.param == "spread":
        request.getfixturevalue("everything_is_large")


@pytest.fixture
def lopsided(spark):
    """600,000 rows, half of them with the key 0."""
    return spark.range(600_000, numPartitions=32).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )


def random_rows():
    random = Random(0)
    places = random.sample(range(-500, 500), 300)
    common = ["hot"] * 4 + [None] * 3
    return [
        (
            random.choice([*common, f"k{place % 20}"]),
            place,
            random.choice([None, -2, 1, 7]),
        )
        for place in places
    ]


def test_only_a_key_that_fills_a_partition_is_hot(spark, lopsided):
    assert find_hot_key_hashes(lopsided, ["key"]) == [
        spark.sql("SELECT xxhash64(0L)").first()[0]
    ]
    assert find_hot_key_hashes(lopsided, ["id"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("either_route")
def test_salted_join_equals_the_plain_join(spark, how):
    rows = frame(spark, "key string, place int, value int", random_rows() * 2)
    lookup = frame(
        spark,
        "key string, found int",
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
    )
    assert to_multiset(salted_join(rows, lookup, ["key"], how)) == to_multiset(
        rows.join(lookup, "key", how)
    )


def test_salted_join_refuses_what_it_would_get_wrong(spark):
    rows = frame(spark, "key int", [(1,)])
    with pytest.raises(ValueError, match="unmatched lookup rows"):
        salted_join(rows, rows, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(rows, rows.selectExpr("bigint(key) AS key"), ["key"])


@pytest.mark.usefixtures("either_route")
def test_mark_first_flags_one_of_several_equal_rows(spark):
    rows = random_rows() * 3
    marked = mark_first(
        frame(spark, "key string, place int, value int", rows),
        ["key"],
        ["place"],
        "first",
    )
    least = [
        min((row for row in rows if row[0] == key), key=lambda row: row[1])
        for key in {row[0] for row in rows}
    ]
    assert to_multiset(marked.filter("first").drop("first")) == to_multiset(least)
    assert to_multiset(marked.drop("first")) == to_multiset(rows)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.usefixtures("either_route")
def test_ordered_scan_equals_brute_force(spark, keys):
    rows = random_rows()
    covers = {
        Span.SO_FAR: lambda own, other: other <= own,
        Span.BEFORE: lambda own, other: other < own,
        Span.AFTER: lambda own, other: other > own,
        Span.WHOLE: lambda own, other: True,
    }
    wanted = [(function, span) for function in (sum, min, max) for span in Span]

    def measured(row, function, span):
        group = (other for other in rows if not keys or other[0] == row[0])
        values = [
            value
            for _, place, value in group
            if covers[span](row[1], place) and value is not None
        ]
        return function(values) if values else None

    measures = {
        f"m{place}": Measure(function.__name__, "value", span)
        for place, (function, span) in enumerate(wanted)
    }
    result = ordered_scan(
        frame(spark, "key string, place int, value int", rows),
        keys,
        ["place"],
        **measures,
    )
    assert to_multiset(result) == to_multiset(
        (*row, *(measured(row, *measure) for measure in wanted)) for row in rows
    )


@pytest.mark.usefixtures("everything_is_large")
def test_cuts_from_another_table_do_not_change_a_scan(spark):
    rows = frame(spark, "key string, place int, value int", random_rows())
    unlike = rows.selectExpr("key", "place * 3 + 100 AS place").filter(
        "key IS NOT NULL"
    )
    scanned = ordered_scan(
        rows, ["key"], ["place"], cut_from=unlike, total=Measure("sum", "value")
    )
    assert to_multiset(scanned) == to_multiset(
        rows.selectExpr("*", "sum(value) OVER (PARTITION BY key ORDER BY place)")
    )


def with_noon_interval(rows, start, end):
    return rows.withColumns(
        {start: timestamp_literal(NOON), end: add_seconds(timestamp_literal(NOON), 1)}
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda rows: salted_join(rows, rows.select("key").distinct(), ["key"]),
        lambda rows: mark_first(rows, ["key"], ["id"], "first"),
        lambda rows: ordered_scan(rows, ["key"], ["id"], total=Measure("sum", "id")),
        lambda rows: ordered_scan(
            rows.repartition("key"), ["key"], ["id"], total=Measure("sum", "id")
        ),
        lambda rows: ordered_scan(rows, [], ["id"], total=Measure("sum", "id")),
        lambda rows: salted_join(
            rows.repartition("key"), rows.select("key").distinct(), ["key"]
        ),
        lambda rows: mark_first(rows.repartition("key"), ["key"], ["id"], "first"),
        lambda rows: two_sided_salted_join(
            rows.select("key").distinct(), rows, ["key"]
        ),
        lambda rows: overlap_join(
            with_noon_interval(rows, "a", "b"),
            with_noon_interval(rows.select("key").distinct(), "c", "d"),
            ["key"],
            ("a", "b"),
            ("c", "d"),
        ),
    ],
    ids=[
        *("join", "first", "scan", "scan of keyed input", "scan without keys"),
        *(
            "join of keyed input",
            "first of keyed input",
            "join with a hot right side",
            "overlaps in one cell",
        ),
    ],
)
def test_no_task_gets_the_hot_key_whole(spark, lopsided, operator):
    with session_settings(spark, STATIC_SHUFFLE_CONF):
        assert largest_partition_share(lopsided.repartition(col("key"))) > 0.5
        assert largest_partition_share(operator(lopsided)) < 0.25
