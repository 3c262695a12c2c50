"""Test that sketches and intervals stay within their stated error bounds."""

import re
from collections import Counter
from math import ceil, sqrt

import pytest

from tests.support import expected_for
from wavetally import queries


@pytest.fixture(params=["awkward_dir", "deserted_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_between_ranks(value, sorted_values, low, high):
    """Return whether a value lies between those at two 1-based ranks, clamped to the list bounds."""
    low, high = (min(max(rank, 1), len(sorted_values)) for rank in (low, high))
    return sorted_values[low - 1] <= value <= sorted_values[high - 1]


def test_approx_common_selections_includes_frequent_and_excludes_rare(spark, data_dir):
    selection_counts = Counter()
    respondent_counts = Counter()
    for row in expected_for(data_dir).rows(
        "canonical_answers",
        "surveyed_in, question_index, id, list(response ORDER BY response) AS selection",
        "WHERE question_type = 'M' GROUP BY ALL",
    ):
        selection_counts[
            row["surveyed_in"], row["question_index"], tuple(row["selection"])
        ] += 1
        respondent_counts[row["surveyed_in"], row["question_index"]] += 1

    result = queries.approx_common_selections(spark, data_dir).collect()
    actual_keys = {
        (year, question, tuple(selection)) for year, question, selection, *_ in result
    }
    assert len(actual_keys) == len(result)
    assert actual_keys >= {
        key
        for key, count in selection_counts.items()
        if count * 100 >= respondent_counts[key[:2]]
    }
    for year, question, selection, n_respondents, estimate in result:
        count = selection_counts[year, question, tuple(selection)]
        assert n_respondents == respondent_counts[year, question]
        assert count * 200 >= n_respondents >= abs(estimate - count) * 200
