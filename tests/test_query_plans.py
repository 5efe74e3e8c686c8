"""Test the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from kerbline.functions.json_text import parse_json_object
from kerbline.jobs import JOBS
from tests.builders import write_tables
from tests.unruly_registry import generate_dirty_tables


@pytest.fixture(scope="module")
def many_files_dir(spark, tmp_path_factory) -> str:
    """Write each registry table as one file per core to mimic a large dataset."""
    data_dir = tmp_path_factory.mktemp("many")
    rows_by_table = generate_dirty_tables(seed=7)
    n_cores = spark.sparkContext.defaultParallelism
    for part in range(n_cores):
        write_tables(
            data_dir,
            **{name: rows[part::n_cores] for name, rows in rows_by_table.items()}
        )
    return str(data_dir)


@pytest.fixture
def plan_of(spark, many_files_dir, configure, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's writes and its result."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": 5000,
            "spark.sql.debug.maxToStringFields": 500,
        }
    )

    def with_explain(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain()
            write(writer, *args, **kwargs)

        return explain_and_write

    for method in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_explain(getattr(DataFrameWriter, method))
        )

    def explain(name: str) -> str:
        JOBS[name](spark, many_files_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("geometry_feature_table", ["egenskaper", "relasjoner", "lokasjon"]),
        ("attribute_values", ["kvalitet", "relasjoner", "lokasjon", "wkt"]),
        ("geometry_quality_columns", ["verdi:", "metadata"]),
        ("objects_in_area", ["egenskaper", "stedfestinger", "wkt"]),
        ("relation_faults", ["egenskaper", "lokasjon", "navn"]),
        ("contract_area_quantities", ["egenskaper", "vegsystemreferanser", "wkt"]),
        ("road_length_rollup", ["wkt", "kortform"]),
        ("approx_frequent_values", ["kvalitet", "navn"]),
    ],
)
def test_unused_nested_fields_are_pruned(plan_of, name, unread):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert read_schemas and not [field for field in unread if field in read_schemas]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("road_reference_columns", 0),
        ("relation_lists", 0),
        ("changeset_document_scan", 0),
        ("feature_table_export", 1),
        ("attribute_values", 1),
        ("attribute_changes", 1),
        ("object_points", 1),
    ],
)
def test_jobs_avoid_extra_shuffles_python_udfs_and_cross_joins(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["feature_table_export", "road_network_export", "download_progress"]
)
def test_page_body_is_parsed_once(plan_of, name):
    parse_expr = parse_json_object("body", "struct< >")
    assert plan_of(name).count("from_json(") == parse_expr.count("from_json(")


def test_request_filters_are_pushed_down(plan_of):
    assert "EqualTo(fylke,50)" in plan_of("road_network_snapshot_export")
    assert "EqualTo(type_id,487)" in plan_of("feature_table_export")


@pytest.mark.parametrize(
    "name", ["requested_feature_table", "feature_tables_all_types"]
)
def test_deliveries_are_ranked_once_on_narrow_projection(plan_of, name):
    plan = plan_of(name)
    scans = re.findall(
        r"road_objects.parquet.*PushedFilters: (.*), ReadSchema: (.*)", plan
    )
    (_, ranking_schema), (pushed_filters, payload_schema) = sorted(
        scans, key=lambda scan: len(scan[1])
    )
    ranking_fields = {"row_id", "fetched_at", "type_id", "id", "metadata", "versjon"}
    assert set(re.findall(r"(\w+):", ranking_schema)) == ranking_fields
    assert "egenskaper" in payload_schema
    assert ("EqualTo(type_id,487)" in pushed_filters) == (
        name == "requested_feature_table"
    )


@pytest.mark.parametrize(
    "name", ["lines_to_polygons", "line_simplicity", "ring_threshold_sweep"]
)
def test_short_and_long_lines_are_each_scanned_once(plan_of, name):
    plan = plan_of(name)
    scans = re.findall(
        r"FileScan .*DataFilters: .*(<= 96|> 96).*survey_lines.parquet", plan
    )
    assert (
        sorted(scans) == ["<= 96", "> 96"] and plan.count("survey_lines.parquet") == 2
    )
    shuffles = re.findall(r"\bExchange (.*)", plan)
    assert len(shuffles) <= 7 and not any(
        re.search(r"\bwkt#", shuffle) for shuffle in shuffles
    )


def test_small_download_files_are_read_back_in_one_scan(plan_of):
    *write_plans, result_plan = plan_of("download_files_export").split(
        "== Physical Plan =="
    )
    assert not any("FileScan text" in plan for plan in write_plans)
    assert re.findall(r"FileScan (\w+)", result_plan) == ["text", "parquet"]


def test_page_chain_walk_does_not_rescan_chains_per_outcome(plan_of):
    result_plan = plan_of("page_chain_walk").split("== Physical Plan ==")[-1]
    assert len(re.findall(r"FileScan .*in_order", result_plan)) == 2


def test_single_small_file_is_repartitioned_before_parsing(spark, unruly_dir, capsys):
    JOBS["line_measures"](spark, unruly_dir).explain()
    should_repartition = spark.sparkContext.defaultParallelism >= 4
    assert ("RoundRobinPartitioning" in capsys.readouterr().out) == should_repartition
