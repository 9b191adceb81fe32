"""End-to-end CLI tests, from input files on disk to stored results."""

import json

from tests.files import make_csv, make_zip
from tractwise.cli import main


def read_report(capsys) -> dict:
    return json.loads(capsys.readouterr().out.splitlines()[-1])


def test_list_command_prints_jobs(capsys):
    assert main(["list"]) == 0
    assert "nearest_school " in capsys.readouterr().out


def test_landing_file_again_supersedes_previous_version(spark, tmp_path, capsys):
    zip_path = tmp_path / "census.zip"
    data_args = ["--data", str(tmp_path / "data")]
    for school_id in ("1", "2"):
        zip_path.write_bytes(
            make_zip(
                {
                    "basica.csv": make_csv(
                        [{"co_entidade": school_id, "no_regiao": "Nordeste"}]
                    )
                }
            )
        )
        assert main(["land", "school_census", str(zip_path), *data_args]) == 0
        assert read_report(capsys)["figures"] == {"landed_files": {"added": 1}}
    assert (
        main(
            [
                "run",
                "school_census_ingest",
                *data_args,
                "--warehouse",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "out/results/school_census_ingest"))
    assert [(row.file_id, row.co_entidade) for row in result_df.collect()] == [(2, "2")]


def test_rejects_file_without_required_metadata(spark, tmp_path, capsys):
    assert (
        main(
            ["land", "boundary", "layer.zip", "--state", "PB", "--data", str(tmp_path)]
        )
        == 1
    )
    assert read_report(capsys)["failure"] == "A boundary file needs its level."


def test_failures_set_exit_code_and_still_print_report(
    spark, sample_data, tmp_path, capsys
):
    assert (
        main(
            [
                "education",
                "--data",
                str(tmp_path),
                "--warehouse",
                str(tmp_path),
                "--stages",
                "tracts",
            ]
        )
        == 1
    )
    assert read_report(capsys)["failure"] == "Stage 'tracts' failed"

    expected = {
        "region": {"name": "NORDESTE", "states": ["PB"]},
        "min_municipalities": 223,
        "population": [1, 10_000_000],
        "capitals": {},
        "municipalities_per_state": {"PB": 223},
    }
    (tmp_path / "expected.json").write_text(json.dumps(expected))
    assert (
        main(
            [
                "accept",
                "--data",
                str(sample_data / "sf0.001"),
                "--expected",
                str(tmp_path / "expected.json"),
            ]
        )
        == 1
    )
    assert {finding["severity"] for finding in read_report(capsys)["findings"]} == {
        "warning",
        "error",
    }
