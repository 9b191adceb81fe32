"""Fuzz tests checking that ingest jobs never fail on randomly corrupted synthetic files."""

import io
import random
import zipfile

import pytest

from tests.files import GRS80_WKT, make_shapefile, workbook, make_zip
from tests.geometry import box
from tests.support import records
from tractwise.plans.ingest.audit import landed_archive_audit
from tractwise.plans.ingest.boundaries import reproject_boundaries
from tractwise.plans.ingest.census_themes import census_theme_ingest
from tractwise.plans.ingest.indicator_sheets import indicator_workbook_ingest
from tractwise.plans.ingest.postal_codes import postal_lookup_ingest
from tractwise.plans.ingest.school_census import school_census_ingest

NUM_CORRUPTED_COPIES = 600

FEATURES = [({"cd_setor": "25"}, [box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)]), ({}, None)]
CONIC_WKT = f'PROJCS["P",{GRS80_WKT},PROJECTION["Albers"],PARAMETER["Standard_Parallel_1",-2],UNIT["m",1]]'
VALID_FILES = {
    "school_census": make_zip(
        {"basica.csv": 'NO_REGIAO;CO_ENTIDADE\nNordeste;"1"\nNordeste;2\n'}
    ),
    "census_theme": make_zip({"t.csv": '"CD_SETOR";"V01"\r\n"25";"1"\r\n'}),
    "indicator_sheet": workbook({"S": {1: ["CO_ESCOLA", "V", "W"], 2: [1, "a", "b"]}}),
    "boundary": make_zip(make_shapefile(FEATURES, CONIC_WKT)),
    "postal": b'[{"cep": 1, "latitude": 2.5, "bairro": "a\\u00e3"}, {"cep": "2"}]',
}


def corrupt_bytes(data: bytes, rng: random.Random) -> bytes:
    offset = rng.randrange(len(data))
    noise = rng.choice(
        [b"", b"\0", b"\xff", b'"', b"\n", b"0", b"9" * 30, rng.randbytes(2)]
    )
    return (
        data[:offset]
        + noise
        + data[offset + rng.choice([len(noise), len(noise), 1, 9, 10**6]) :]
    )


def corrupt_file(content: bytes, rng: random.Random) -> bytes:
    """Corrupt a file. For ZIPs, usually corrupt one member and re-zip so checksums stay valid."""
    if not content.startswith(b"PK") or rng.random() < 0.2:
        return corrupt_bytes(content, rng)
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = {name: archive.read(name) for name in archive.namelist()}
    name = rng.choice(list(members))
    return make_zip({**members, name: corrupt_bytes(members[name], rng)})


@pytest.mark.parametrize(
    ("kind", "job", "source"),
    [
        ("school_census", school_census_ingest, "school_census"),
        ("census_theme", census_theme_ingest, "census_themes"),
        ("indicator_sheet", indicator_workbook_ingest, "indicator_sheets"),
        ("boundary", reproject_boundaries, "reprojected_boundaries"),
        ("postal", postal_lookup_ingest, "postal_codes"),
    ],
)
def test_corrupt_file_is_ingested_or_rejected(
    spark, inputs, warehouse, kind, job, source
):
    rng = random.Random(11)
    metadata = {
        "kind": kind,
        "nivel": "setor",
        "dataset": "basico" if "theme" in kind else "inse",
    }
    contents = [
        corrupt_file(VALID_FILES[kind], rng) for _ in range(NUM_CORRUPTED_COPIES)
    ]
    files = [
        {**metadata, "file_path": f"{n}.xlsx", "content": c}
        for n, c in enumerate(contents)
    ]
    inputs.add("landed_files", files)

    ingested_ids = {
        row.get("file_id") for row in records(job(spark, inputs.path, warehouse))
    }
    rejected_ids = {
        row["file_id"] for row in records(warehouse.read(f"rejected/{source}"))
    }
    assert ingested_ids and rejected_ids and ingested_ids.isdisjoint(rejected_ids)
    audit_rows = records(landed_archive_audit(spark, inputs.path))
    assert {
        row["file_id"] for row in audit_rows if row["status"] not in ("ok", "projected")
    } <= rejected_ids
