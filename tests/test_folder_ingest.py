"""Tests for ingesting downloaded files in place from a folder."""

import zipfile

import pyarrow.parquet as pq
import pytest

from tests.files import make_csv, make_zip
from tests.support import assert_same_rows, make_df, collect_by_key, records
from tractwise.cli import main
from tractwise.plans.ingest.audit import landed_archive_audit
from tractwise.plans.ingest.boundaries import boundary_ingest
from tractwise.plans.ingest.census_themes import census_theme_ingest
from tractwise.plans.ingest.folder import ingest_folder
from tractwise.plans.ingest.indicator_sheets import indicator_workbook_ingest
from tractwise.plans.ingest.postal_codes import postal_lookup_ingest
from tractwise.plans.ingest.school_census import school_census_ingest
from tractwise.session import run_together
from tractwise.sources import byte_ranges
from tractwise.sources.archives import CORRUPT_FILE_ERRORS
from tractwise.sources.warehouse import Warehouse

INGEST_JOBS = [
    school_census_ingest,
    indicator_workbook_ingest,
    census_theme_ingest,
    boundary_ingest,
    postal_lookup_ingest,
]


def read_silver_tables(root) -> dict[str, list[dict]]:
    folders = [marker.parent for marker in root.glob("silver/**/_SUCCESS")]
    return {
        str(folder.relative_to(root)): pq.read_table(folder).to_pylist()
        for folder in folders
    }


def test_folder_ingest_matches_individual_ingest_jobs(
    spark, sample_data, warehouse, tmp_path
):
    data_dir = str(sample_data / "sf0.001")
    download_dir = tmp_path / "downloads"
    landed_df = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    for file in records(landed_df.orderBy("file_id")):
        path = download_dir / file["file_path"].lstrip("/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    mtimes_before = {path: path.stat().st_mtime_ns for path in download_dir.rglob("*")}
    ledger_df = ingest_folder(str(download_dir), landed_df.drop("content"), warehouse)
    assert {
        path: path.stat().st_mtime_ns for path in download_dir.rglob("*")
    } == mtimes_before

    reference_warehouse = Warehouse(spark, str(tmp_path / "from_table"))
    run_together(
        spark,
        [
            lambda job=job: job(spark, data_dir, reference_warehouse)
            for job in INGEST_JOBS
        ],
    )
    actual = read_silver_tables(tmp_path / "warehouse")
    expected = read_silver_tables(tmp_path / "from_table")
    assert actual.keys() == expected.keys()
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)
    audit_df = landed_archive_audit(spark, data_dir)
    assert collect_by_key(
        ledger_df.select(audit_df.columns), "file_id"
    ) == collect_by_key(audit_df, "file_id")
    primary_tables = [
        rows for name, rows in expected.items() if "school_domains" not in name
    ]
    assert ledger_df.groupBy().sum("kept_records").first()[0] == sum(
        map(len, primary_tables)
    )


def test_ledger_reports_large_missing_and_invalid_files(spark, warehouse, tmp_path):
    schools = [
        {"co_entidade": key, "no_regiao": "Nordeste"} for key in ("9", "10", "9", None)
    ]
    # Start the archive at a 5 GiB offset; the file is sparse, so the gap uses no disk space.
    with (tmp_path / "huge.zip").open("wb") as stream:
        stream.seek(5 << 30)
        with zipfile.ZipFile(stream, "w") as archive:
            archive.writestr("basica.csv", make_csv(schools))
    (tmp_path / "other.zip").write_bytes(make_zip({"notes.txt": "a"}))
    (tmp_path / "empty.zip").touch()
    (tmp_path / "a.json").write_text('[{"cep": 1}, {"cep": "00000001"}]')
    (tmp_path / "b.json").write_text('[{"cep": 1}, {"cep": 2}]')
    file_names = ["huge.zip", "other.zip", "empty.zip", "gone.zip", "a.json", "b.json"]
    rows = [
        (n, name, "postal" if n > 3 else "school_census")
        for n, name in enumerate(file_names)
    ]
    manifest_df = make_df(spark, "file_id int, file_path string, kind string", rows)
    ledger_rows = sorted(ingest_folder(str(tmp_path), manifest_df, warehouse).collect())
    assert [tuple(row)[3:] for row in ledger_rows] == [
        ("ok", 4, 2, "10", "9"),
        ("no_member", 0, 0, None, None),
        ("empty", 0, 0, None, None),
        ("absent", 0, 0, None, None),
        ("ok", 1, 1, "00000001", "00000001"),
        ("ok", 1, 1, "00000002", "00000002"),
    ]
    assert ledger_rows[0].size_bytes > 5 << 30 and ledger_rows[3].size_bytes is None
    assert warehouse.report.figures["rejected/school_census"] == {"rows": 3}


def test_storage_error_is_not_treated_as_corrupt_file(monkeypatch):
    def raise_connection_reset(location: str):
        raise OSError("connection reset")

    monkeypatch.setattr(byte_ranges, "file_system", raise_connection_reset)
    with pytest.raises(byte_ranges.StorageError) as exc_info:
        byte_ranges.open_byte_stream({"location": "somewhere", "size_bytes": 1})
    assert not isinstance(exc_info.value, CORRUPT_FILE_ERRORS)


def test_ingest_command_accepts_csv_manifest(warehouse, tmp_path):
    (tmp_path / "a.json").write_text('[{"cep": 1}]')
    (manifest_path := tmp_path / "listing.csv").write_text(
        "file_id,file_path,kind\n7,a.json,postal\n"
    )
    path_args = ["--data", str(tmp_path), "--warehouse", warehouse.root]
    assert main(["ingest", str(manifest_path), *path_args]) == 0
    assert warehouse.read("gold/ingest_ledger").first()[:5] == (
        7,
        "postal",
        12,
        "ok",
        1,
    )
