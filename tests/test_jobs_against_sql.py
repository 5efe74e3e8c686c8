"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

import pytest

from kerbline.jobs import JOBS, get_reference_sql
from kerbline.session import ROWS_PER_TASK
from tests.comparison import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


def assert_job_matches_sql(spark, name: str, data_dir: str) -> None:
    result = JOBS[name](spark, data_dir).toArrow()
    assert result.num_rows
    assert_matches_sql(result, get_reference_sql(JOBS[name]), data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_registry(spark, data_root, name):
    assert_job_matches_sql(spark, name, str(data_root / "sf0.01"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_dirty_data_with_large_scale_plans(
    spark, unruly_dir, configure, name
):
    configure(
        {
            ROWS_PER_TASK: 36,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    assert_job_matches_sql(spark, name, unruly_dir)


@pytest.mark.parametrize(
    "name",
    [
        "cascade_reach",
        "changeset_files_round_trip",
        "damage_hotspots",
        "distance_to_main_road",
        "feature_tables_all_types",
        "feature_workbooks_export",
        "indexed_store_request",
        "nearest_segment",
        "objects_in_outlines",
        "page_field_union",
        "ring_threshold_sweep",
        "road_length_rollup",
    ],
)
def test_matches_sql_on_empty_tables(spark, tables, name):
    assert_matches_sql(
        JOBS[name](spark, tables()).toArrow(), get_reference_sql(JOBS[name]), tables()
    )
