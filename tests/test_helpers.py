import pytest

from tests.helpers import find_unmatched_rows


def test_rows_within_float_tolerance_match():
    actual = [("a", 0.0), ("b", 0.1 + 0.2), ("b", 7.0), ("c", float("nan"))]
    expected = [("c", float("nan")), ("b", 7.0), ("b", 0.3), ("a", -2.8e-17)]
    assert find_unmatched_rows(actual, expected) == ([], [])


@pytest.mark.parametrize(
    "other", [("a", 0.50000001), ("a", -0.5), ("a", None), ("b", 0.5)]
)
def test_rows_with_different_values_are_unmatched(other):
    assert find_unmatched_rows([("a", 0.5)], [other]) == ([("a", 0.5)], [other])


def test_duplicate_rows_are_matched_one_to_one():
    assert find_unmatched_rows([("a", 1.0)] * 2, [("a", 1.0)]) == ([("a", 1.0)], [])
