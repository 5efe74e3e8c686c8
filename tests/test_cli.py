"""Tests for the command-line interface."""

import pytest

from kerbline.cli import build_parser, main
from kerbline.jobs import JOBS
from tests.builders import read_csv_table, segment


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = build_parser()
    for args in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args(args)
        assert exc_info.value.code == 0
    assert capsys.readouterr().out.count("  --data-dir DATA_DIR\n") >= len(JOBS)


def test_options_are_parsed_as_job_parameter_types():
    def parse(command: str):
        return build_parser().parse_args([*command.split(), "--data-dir", "d"])

    assert parse("ring_threshold_sweep --thresholds 1 2.5").thresholds == [1.0, 2.5]
    options = parse("feature_table_export --type-id 50 --no-quality")
    assert (options.type_id, options.quality, hasattr(options, "geometry")) == (
        50,
        False,
        False,
    )


def test_job_result_is_saved_but_never_overwritten(spark, tables, out):
    segments = [segment(n, kommune=n, startdato="2010-01-01") for n in (1, 2)]
    args = [
        "road_network_snapshot_export",
        "--data-dir",
        tables(road_segments=segments),
    ]
    args += ["--tidspunkt", "2020-01-01", "--fylke", "", "--kommune", "2"]
    args += ["--result", str(out), "--result-format", "csv"]
    assert main(args) == 0
    assert [record[0] for record in read_csv_table(out)[1]] == ["2"]
    with pytest.raises(SystemExit):
        main(args)


def test_reported_failure_returns_nonzero_exit_code(spark, tables):
    assert main(["road_network_export", "--data-dir", tables()]) == 1
