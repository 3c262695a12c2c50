"""Test iterative algorithms against pure-Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from tests.support import assert_same_rows, expected_for, collect_sorted_tuples
from wavetally import queries
from wavetally.operators import itemsets
from wavetally.operators.frames import create_literal_table
from wavetally.plans.tools import MIN_SUPPORT

RAKING_COLUMNS = ("age", "gender", "country")


@pytest.fixture(params=["awkward_dir", "deserted_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_raking_weights(profiles, n_iterations):
    weights = {profile["id"]: 1.0 for profile in profiles}
    for year in {profile["surveyed_in"] for profile in profiles}:
        wave = [profile for profile in profiles if profile["surveyed_in"] == year]
        for column in RAKING_COLUMNS * n_iterations:
            pooled_counts, weighted_counts = (
                Counter(profile[column] for profile in profiles),
                Counter(),
            )
            for profile in wave:
                weighted_counts[profile[column]] += weights[profile["id"]]
            scale = len(wave) / sum(pooled_counts[value] for value in weighted_counts)
            for profile in wave:
                weights[profile["id"]] *= (
                    scale
                    * pooled_counts[profile[column]]
                    / weighted_counts[profile[column]]
                )
    return weights


def test_wage_fill_in_order(spark, data_dir):
    countries = expected_for(data_dir).rows(
        "country_wages",
        "country_wages.*",
        "JOIN respondent_profile USING (country) GROUP BY ALL ORDER BY min(id)",
    )
    known_wages = [
        (row, row["annual_salary"])
        for row in countries
        if row["wage_source"] == "observed"
    ]
    rows_to_impute = [
        row for row in countries if row["wage_source"] != "observed" and row["area"]
    ]
    for row in rows_to_impute:
        gdp_peers = [
            (peer, wage)
            for peer, wage in known_wages
            if peer["gdp_group"] == row["gdp_group"]
        ]
        peers = [
            (peer, wage) for peer, wage in gdp_peers if peer["area"] == row["area"]
        ] or gdp_peers
        if peers:
            known_wages.append((row, fmean(wage for _, wage in peers)))

    wage_by_country = {row["country"]: wage for row, wage in known_wages}
    expected = [
        {
            "country": row["country"],
            "fill_no": rows_to_impute.index(row) + 1 if row in rows_to_impute else None,
            "annual_salary": wage_by_country.get(row["country"]),
            "difference_ratio": (
                wage_by_country[row["country"]] / row["annual_salary"]
                if row["annual_salary"]
                else None
            ),
        }
        for row in countries
    ]
    assert_same_rows(queries.wage_fill_in_order(spark, data_dir), expected)


def test_frequent_tool_sets(spark, data_dir):
    ids_by_tool = defaultdict(set)
    for row in expected_for(data_dir).rows("tool_answers"):
        ids_by_tool[row["tool"]].add(row["id"])
    all_ids = set().union(*ids_by_tool.values())

    def extend_itemset(tools, respondent_ids):
        for tool in sorted(ids_by_tool):
            matching_ids = respondent_ids & ids_by_tool[tool]
            if (not tools or tool > tools[-1]) and len(matching_ids) * 50 >= len(
                all_ids
            ):
                yield {
                    "tools": [*tools, tool],
                    "set_size": len(tools) + 1,
                    "respondent_count": len(matching_ids),
                    "support": len(matching_ids) / len(all_ids),
                }
                yield from extend_itemset([*tools, tool], matching_ids)

    assert_same_rows(
        queries.frequent_tool_sets(spark, data_dir), extend_itemset([], all_ids)
    )


def test_candidates_and_baskets_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "CHUNK_CANDIDATES", 2)
    monkeypatch.setattr(itemsets, "SHARD_BYTES", 40)
    baskets = [(list("abcd"),)] * 5 + [(list("ab"),)] * 3
    df = create_literal_table(spark, baskets, stack="array<string>").repartition(3)
    result_df = itemsets.frequent_itemsets(df, "stack", MIN_SUPPORT)
    subsets = sorted(
        list(subset) for size in range(1, 5) for subset in combinations("abcd", size)
    )
    expected = [(subset, 8 if set(subset) <= set("ab") else 5) for subset in subsets]
    assert (
        collect_sorted_tuples(result_df.select("items", "respondent_count")) == expected
    )


def test_min_support_threshold_is_inclusive(spark):
    baskets = [(["a", "b"],)] * 7 + [(["c"],)] * 6 + [(["d"],)] * 337 + [([],)] * 9
    df = create_literal_table(spark, baskets, stack="array<string>").repartition(3)
    assert collect_sorted_tuples(
        itemsets.frequent_itemsets(df, "stack", MIN_SUPPORT)
    ) == [
        (["a"], 1, 7, 0.02),
        (["a", "b"], 2, 7, 0.02),
        (["b"], 1, 7, 0.02),
        (["d"], 1, 337, 337 / 350),
    ]
