"""Tests for physical plan properties that matter on a cluster but are not visible in results."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import physical_plan
from wavetally import queries
from wavetally.errors import SetupError
from wavetally.folders import scratch_folder, new_work_folder
from wavetally.operators.joins import materialize_summary


def get_scanned_columns(df):
    """Return the maximum number of columns read by any scan in the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return max(
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (queries.approx_duration_quantiles, 3),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, most):
    assert get_scanned_columns(query(spark, small_dir)) == most


@pytest.mark.parametrize(
    "query",
    [
        queries.enriched_respondents,
        queries.missing_token_audit,
    ],
)
def test_plan_has_one_scan_per_wave_and_one_shuffle(spark, awkward_dir, query):
    plan = physical_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 3
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plan
    )


def test_country_lookups_are_broadcast_only_when_small(spark, awkward_dir, request):
    assert (
        physical_plan(queries.country_wages(spark, awkward_dir)).count(
            "BroadcastHashJoin"
        )
        == 3
    )
    request.getfixturevalue("nothing_is_small")
    assert "Broadcast" not in physical_plan(queries.country_wages(spark, awkward_dir))


def test_top_answers_reuses_exchange_and_applies_partial_group_limit(
    spark, awkward_dir
):
    ranked_df = queries.top_answers_by_title(spark, awkward_dir)
    ranked_df.collect()
    plan = physical_plan(ranked_df).partition("Initial Plan")[0]
    assert "ReusedExchange" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folder_on_cluster_requires_shared_checkpoint_dir():
    work_dir = new_work_folder(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "job"
    )
    assert work_dir.startswith("hdfs:///shared/wavetally-job-")
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        new_work_folder(mock_cluster_session({}), "job")


def test_scratch_folder_is_removed_on_context_exit(spark):
    with scratch_folder(spark, "job") as scratch_uri:
        local_path = Path(urlparse(scratch_uri).path)
        assert local_path.exists()
    assert not local_path.exists()
