"""Test that exact comparison and fingerprinting agree on dataset equality."""

from __future__ import annotations

import pytest

from tests.support import NAN, frame
from twinsite.operators.compare import compare_datasets
from twinsite.operators.fingerprints import compute_fingerprint

UNEQUAL_CASES = {
    "value trades places with null": (
        "a string, b string",
        [(None, "x")],
        [("x", None)],
    ),
    "text slides between columns": ("a string, b string", [("ab", "c")], [("a", "bc")]),
    "same count, other multiplicity": ("a int", [(1,), (1,), (2,)], [(1,), (2,), (2,)]),
    "row added twice": ("a int", [(1,)], [(1,), (2,), (2,)]),
    "null and empty text": ("a string", [(None,)], [("",)]),
    "null and empty bytes": ("a binary", [(None,)], [(b"",)]),
    "composed and decomposed accent": ("a string", [("é",)], [("é",)]),
    "null and empty list": ("a array<int>", [(None,)], [([],)]),
    "empty list and list of null": ("a array<int>", [([],)], [([None],)]),
    "order of a list": ("a array<int>", [([1, None],)], [([None, 1],)]),
    "split of nested lists": (
        "a array<array<int>>",
        [([[1], [2]],)],
        [([[1, 2], []],)],
    ),
    "null and struct of nulls": ("a struct<x:int>", [(None,)], [({"x": None},)]),
    "null and empty map": ("a map<string,int>", [(None,)], [([],)]),
    "values of a map swapped": (
        "a map<string,int>",
        [([("k", 1), ("l", None)],)],
        [([("k", None), ("l", 1)],)],
    ),
    "no rows and a row of nulls": ("a int", [], [(None,)]),
}

EQUAL_CASES = {
    "row order": ("a int", [(1,), (2,), (2,)], [(2,), (1,), (2,)]),
    "NaN, null and signed zero": (
        "a double",
        [(NAN,), (None,), (0.0,)],
        [(None,), (NAN,), (-0.0,)],
    ),
    "order of a map deep inside": (
        "a array<struct<m:map<string,map<int,int>>>>",
        [([{"m": [("k", [(1, 2), (3, 4)]), ("l", None)]}],)],
        [([{"m": [("l", None), ("k", [(3, 4), (1, 2)])]}],)],
    ),
    "awkward column names": (
        "`a.b` int, `c ``d` int, in_source int",
        [(1, 2, 3)],
        [(1, 2, 3)],
    ),
    "no rows": ("a int", [], []),
}


@pytest.mark.parametrize("case", [*UNEQUAL_CASES, *EQUAL_CASES])
def test_comparison_and_fingerprint_agree_on_equality(spark, case):
    schema, *datasets = (UNEQUAL_CASES | EQUAL_CASES)[case]
    source_df, target_df = (frame(spark, schema, rows) for rows in datasets)
    assert compare_datasets(source_df, target_df).first().passed is (
        case in EQUAL_CASES
    )
    assert (
        compute_fingerprint(source_df) == compute_fingerprint(target_df.repartition(3))
    ) is (case in EQUAL_CASES)


def test_diff_counts_include_duplicate_rows(spark):
    source_df = frame(spark, "a int", [(1,)] * 3 + [(2,)])
    target_df = frame(spark, "a int", [(1,), (3,)])
    assert tuple(compare_datasets(source_df, target_df).first()) == (
        True,
        "",
        4,
        2,
        3,
        1,
        False,
    )


def test_columns_are_matched_by_name(spark):
    source_df = frame(spark, "a int, b int", [(1, 2)])
    assert compare_datasets(source_df, source_df.select("b", "a")).first().passed
    assert compute_fingerprint(source_df) == compute_fingerprint(
        source_df.select("b", "a")
    )


@pytest.mark.parametrize(
    ("copied", "differing"),
    [
        (["a", "string(b) AS b"], "b"),
        (["a", "b AS B"], "B,b"),
        (["a"], "b"),
        (["*", "0 AS c"], "c"),
    ],
)
def test_schema_mismatch_is_reported_without_comparing_rows(spark, copied, differing):
    source_df = frame(spark, "a int, b int", [(1, 2)])
    report = compare_datasets(source_df, source_df.selectExpr(*copied)).first()
    assert tuple(report) == (False, differing, 1, 1, None, None, False)
