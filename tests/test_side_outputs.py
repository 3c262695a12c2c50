"""Tests for the wide tables and reports that some queries write as side outputs."""

from tests.support import assert_same_rows, expected_for
from wavetally import queries


def test_local_wages_writes_all_years_and_conflicts(spark, awkward_dir, tmp_path):
    queries.local_wages(spark, awkward_dir, str(tmp_path))
    wages_df = spark.read.parquet(str(tmp_path / "local_wages"))
    conflicts_df = spark.read.parquet(str(tmp_path / "wage_conflicts"))

    assert wages_df.where("country = 'Cor'").first().wage_2025 == 5.0
    assert_same_rows(
        wages_df.drop("wage_2025"), expected_for(awkward_dir).rows("local_wages")
    )
    assert {row.country for row in conflicts_df.collect()} == {"Taiwan", "Alba"}


def test_students_with_job_title_are_reported(spark, awkward_dir, tmp_path):
    untitled_count = queries.students_without_title(
        spark, awkward_dir, str(tmp_path)
    ).count()
    expected = expected_for(awkward_dir).query(
        f"SELECT count(*) AS students, students - {untitled_count} AS titled "
        "FROM wave_2022 WHERE q5 = 'Yes'"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "student_titles")), expected)
