from pathlib import Path

import pytest

from climbout import cli
from climbout.catalog import get_all_jobs
from climbout.sources.major_airports import MAJOR_AIRPORTS
from tests.support import assert_matches_reference_sql


def test_options_are_derived_from_job_signature():
    argv = [
        "airport_deep_dive",
        "in",
        "--years",
        "2020",
        "2021",
        "--cities",
        "Avon",
        "--out-dir",
        "o",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.years, options.cities, options.out_dir) == (
        [2020, 2021],
        ["Avon"],
        "o",
    )


def test_help_and_docs_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert all(
        name in help_text and f"`{name}`" in docs_text for name in get_all_jobs()
    )


def test_save_writes_result_and_fails_if_path_exists(spark, small_dir, tmp_path):
    argv = ["recovery_system", small_dir, "--save", str(tmp_path / "result")]
    cli.main(argv)
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "result")), "recovery_system", small_dir
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(argv)


def test_builds_scorecard_from_source_csv_with_starter_list(
    spark, tmp_path, out_dir, capsys
):
    airport_code, *_, geo = MAJOR_AIRPORTS[3]
    # Synthetic data in the publisher's CSV format.
    lines = ["REF_DATE,GEO,Air passenger traffic,UOM,SCALAR_FACTOR,VALUE,STATUS"] + [
        f'{year},"{geo}","Total, passenger sector",Number,units,{value},'
        for year, value in [(2019, 200), (2024, 220)]
    ]
    (tmp_path / "csv" / "annual").mkdir(parents=True)
    (tmp_path / "csv" / "annual" / "traffic.csv").write_text(
        "\n".join(lines), encoding="utf-8-sig"
    )

    cli.main(["dim_airport", out_dir, "--out-dir", out_dir, "--starter-list"])
    cli.main(
        [
            "files_to_report",
            out_dir,
            "--out-dir",
            out_dir,
            "--csv-dir",
            str(tmp_path / "csv"),
        ]
    )
    capsys.readouterr()
    cli.main(["table", out_dir, "--name", "executive_scorecard"])
    (line,) = [
        line for line in capsys.readouterr().out.splitlines() if airport_code in line
    ]
    assert "110.0" in line
