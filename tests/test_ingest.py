"""Test the ingest jobs against reference readers on sample data, and on edge-case files."""

import io
import json
import re
import zipfile

import pytest

from tests import decoding
from tests.files import GRS80_WKT, make_csv, make_shapefile, workbook, make_zip
from tests.geometry import box
from tests.support import assert_same_rows, collect_by_key, records
from tractwise.plans.ingest.audit import landed_archive_audit
from tractwise.plans.ingest.boundaries import boundary_ingest, reproject_boundaries
from tractwise.plans.ingest.census_themes import census_theme_ingest
from tractwise.plans.ingest.indicator_sheets import indicator_workbook_ingest
from tractwise.plans.ingest.postal_codes import postal_lookup_ingest
from tractwise.plans.ingest.school_census import (
    filter_by_region,
    scan_unpacked,
    school_census_ingest,
)
from tractwise.sources import delimited, json_arrays, scans, workbooks
from tractwise.sources.schemas import SCHOOL_COLUMNS, SCHOOL_DOMAINS
from tractwise.sources.warehouse import Warehouse

PLATE_CARREE_WKT = (
    f'PROJCS["Grid",{GRS80_WKT},PROJECTION["Plate_Carree"],UNIT["Meter",1.0]]'
)


@pytest.fixture(params=["whole", "in pieces"])
def piece_sizes(request, monkeypatch):
    """Run once with default chunk sizes and once with sizes small enough to split most files."""
    if request.param == "in pieces":
        monkeypatch.setattr(delimited, "BLOCK_BYTES", 8_192)
        monkeypatch.setattr(workbooks, "FRAGMENT_BYTES", 20_000)
        monkeypatch.setattr(json_arrays, "BLOCK_BYTES", 8_192)
        monkeypatch.setattr(scans, "SHAPES_PER_PIECE", 7)


def add_files(inputs, kind: str, contents: dict[str, bytes], **metadata) -> None:
    rows = [
        {"file_path": path, "kind": kind, "content": data, **metadata}
        for path, data in contents.items()
    ]
    inputs.add("landed_files", rows)


def read_rejection_reasons(warehouse, source: str) -> dict[str, str]:
    return {
        row["file_path"]: row["problem"]
        for row in records(warehouse.read(f"rejected/{source}"))
    }


def test_school_census_ingest_matches_reference(
    spark, sample_data, warehouse, piece_sizes
):
    data_dir = sample_data / "sf0.1"
    actual = collect_by_key(
        school_census_ingest(spark, str(data_dir), warehouse), "file_id", "record_no"
    )
    expected = decoding.read_school_records(data_dir)
    assert_same_rows(records(warehouse.read("silver/school_census")), expected)
    for row in expected:
        non_null_count = sum(row[name] is not None for name in SCHOOL_COLUMNS)
        assert (
            actual[row["file_id"], row["record_no"]]["filled_cells"] == non_null_count
        )
    row_counts = {
        warehouse.report.figures[f"silver/school_domains/{name}"]["rows"]
        for name in SCHOOL_DOMAINS
    }
    assert row_counts == {len(expected)}


def test_workbook_ingest_matches_reference(spark, sample_data, piece_sizes):
    data_dir = sample_data / "sf0.1"
    expected = {
        (file["file_id"], row_number, name, file["dataset"], cells["CO_ENTIDADE"], text)
        for file, row_number, cells in decoding.read_sheet_records(data_dir)
        for name, text in cells.items()
        if text is not None and name[:3] not in ("NU_", "NO_", "SG_", "CO_", "ID_")
    }
    actual = [
        tuple(row.values())
        for row in records(indicator_workbook_ingest(spark, str(data_dir)))
    ]
    assert len(actual) == len(expected) and set(actual) == expected


def test_census_theme_ingest_matches_reference(spark, sample_data, piece_sizes):
    data_dir, expected = sample_data / "sf0.1", []
    for record in decoding.read_theme_records(data_dir):
        cells = [
            (text or "").strip()
            for name, text in record.items()
            if re.fullmatch(r"v\d+", name)
        ]
        numbers = [
            float(c.replace(",", "."))
            for c in cells
            if re.fullmatch(r"-?\d{1,12}([.,]\d+)?", c)
        ]
        cell_counts = {
            "number_cells": len(numbers),
            "missing_cells": len(cells) - len(numbers),
        }
        expected.append(
            {
                **dict(list(record.items())[:5]),
                **cell_counts,
                "cell_total": float(sum(numbers)),
            }
        )
    assert_same_rows(records(census_theme_ingest(spark, str(data_dir))), expected)


def test_boundary_ingest_matches_reference(spark, sample_data, piece_sizes):
    data_dir, expected = sample_data / "sf0.1", []
    result_df = boundary_ingest(spark, str(data_dir))
    for record in decoding.read_boundary_records(data_dir):
        vertices = [vertex for ring in record["rings"] for vertex in ring]
        record |= {"rings": len(record["rings"]), "vertices": len(vertices)}
        for agg_func in (min, max):
            for axis, name in enumerate(("lon", "lat")):
                record[f"{agg_func.__name__}_{name}"] = agg_func(
                    (v[axis] for v in vertices), default=None
                )
        expected.append({name: record.get(name) for name in result_df.columns})
    assert_same_rows(records(result_df), expected)


def test_postal_lookup_ingest_matches_reference(spark, sample_data, piece_sizes):
    data_dir, expected = sample_data / "sf0.1", {}
    result_df = postal_lookup_ingest(spark, str(data_dir))
    for entry in decoding.read_postal_objects(data_dir):
        if entry.get("cep") is not None:
            entry["cep"] = str(entry["cep"]).rjust(8, "0")
            expected.setdefault(
                entry["cep"], {name: entry.get(name) for name in result_df.columns}
            )
    assert collect_by_key(result_df, "cep") == expected


def test_school_census_ingest_handles_malformed_rows_and_archives(
    spark, inputs, warehouse
):
    csv_text = (
        "extra;No_Regiao;co_entidade;DS_ENDERECO\r\n"
        'x;nordeste;1;"Rua ""A""; São\r\nJoão"\r\n\r\n'
        "x;Nordeste ;2;untrimmed region\r\n"
        "x;NORDESTE;3\r\n"
        "x;Nordeste;1; ;surplus\r\n"
    )
    valid_zip = make_zip({"basica/notes.csv": "no", "dados/ED_BASICA.csv": csv_text})
    # Corrupt one byte so that the ZIP member fails its CRC check.
    corrupt_zip = make_zip({"basica.csv": csv_text}, zipfile.ZIP_STORED).replace(
        b"surplus", b"surpluz"
    )
    add_files(inputs, "school_census", {"replaced": valid_zip})
    add_files(
        inputs,
        "school_census",
        {
            "good": valid_zip,
            "replaced": b"",
            "corrupt": corrupt_zip,
            "bare": make_zip({}),
        },
    )
    rows = collect_by_key(
        school_census_ingest(spark, inputs.path, warehouse), "record_no"
    )
    assert {
        n: (row["co_entidade"], row["ds_endereco"], row["filled_cells"])
        for n, row in rows.items()
    } == {
        1: ("1", 'Rua "A"; São\r\nJoão', 3),
        3: ("3", None, 2),
        4: ("1", " ", 3),
    }
    assert read_rejection_reasons(warehouse, "school_census") == {
        "replaced": "empty",
        "corrupt": "unreadable",
        "bare": "no_member",
    }
    assert warehouse.report.messages("error")
    assert (
        collect_by_key(school_census_ingest(spark, inputs.path, warehouse), "record_no")
        == rows
    )


def test_scans_unpacked_archive_in_place(spark, tmp_path):
    csv_text = (
        'NO_REGIAO;EXTRA;DS_ENDERECO\r\nNordeste;x;"Rua ""A"";\nSão"\r\nSul;x;b\r\n'
    )
    archive = make_zip(
        {"dados/ed_basica.csv": csv_text, "dados/suplemento.csv": "OTHER\n1\n"}
    )
    zipfile.ZipFile(io.BytesIO(archive)).extractall(tmp_path)
    schools_df = filter_by_region(scan_unpacked(spark, str(tmp_path)))
    (school,) = records(schools_df.select("file_id", "record_no", *SCHOOL_COLUMNS))
    assert school == dict.fromkeys(SCHOOL_COLUMNS) | {
        "file_id": 1,
        "record_no": 1,
        "no_regiao": "Nordeste",
        "ds_endereco": 'Rua "A";\nSão',
    }


def test_unpacked_and_zipped_archives_produce_same_tables(
    spark, inputs, warehouse, tmp_path
):
    schools = [
        {
            "co_entidade": str(n),
            "no_regiao": "Sul" if n % 3 else "Nordeste",
            "no_entidade": "a\n;é",
        }
        for n in range(20)
    ]
    archive = make_zip({"dados/ed_basica.csv": make_csv(schools)})
    add_files(inputs, "school_census", {"census.zip": archive})
    zipfile.ZipFile(io.BytesIO(archive)).extractall(tmp_path / "unpacked")
    unpacked_warehouse = Warehouse(spark, str(tmp_path / "other"))
    school_census_ingest(spark, inputs.path, warehouse)
    school_census_ingest(
        spark,
        str(tmp_path),
        unpacked_warehouse,
        unpacked_census=str(tmp_path / "unpacked"),
    )
    for name in [
        "school_census",
        *(f"school_domains/{domain}" for domain in SCHOOL_DOMAINS),
    ]:
        unpacked_rows, zipped_rows = (
            records(store.read(f"silver/{name}"))
            for store in (unpacked_warehouse, warehouse)
        )
        assert len(unpacked_rows) == 7
        assert_same_rows(unpacked_rows, zipped_rows)


def test_workbook_ingest_handles_irregular_sheets_and_truncated_files(
    spark, inputs, warehouse
):
    wide_header = ["ID_ESCOLA", "1_CAT.X", *[None] * 26, "FAR & WIDE"]
    xlsx_bytes = workbook(
        {
            "Escolas": {
                1: wide_header,
                2: [11, "--", *[None] * 26, " a<b "],
                4: [None, "a note"],
                5: ["12", 7.50],
            },
            "Outra": {
                1: ["CO_ESCOLA", "SG_UF", "V"],
                2: [13, "PB", 1],
                3: [14, "SP", 2],
                4: [15, None, 3],
            },
        }
    )
    add_files(
        inputs,
        "indicator_sheet",
        {"a.zip": make_zip({"d/a.xlsx": xlsx_bytes}), "b.xlsx": xlsx_bytes[:-30]},
        dataset="inse",
    )
    add_files(
        inputs,
        "indicator_sheet",
        {"c.xlsx": workbook({"S": {9: wide_header[:2], 10: [16, 1]}})},
        dataset="new",
    )

    def ingest_cells(**options) -> list:
        result_df = indicator_workbook_ingest(spark, inputs.path, warehouse, **options)
        return sorted(
            tuple(row)
            for row in result_df.select(
                "co_entidade", "sheet_row", "column_name", "cell"
            ).collect()
        )

    assert ingest_cells() == [
        ("11", 2, "FAR & WIDE", " a<b "),
        ("12", 5, "1_CAT.X", "7.5"),
        ("16", 10, "1_CAT.X", "1"),
    ]
    assert read_rejection_reasons(warehouse, "indicator_sheets") == {
        "b.xlsx": "unreadable"
    }
    assert (
        collect_by_key(warehouse.read("silver/indicator_sheets/inse"), "record_no")[5][
            "1_CAT.X"
        ]
        == "7.5"
    )
    assert (
        warehouse.read("silver/indicator_sheets/unassigned").first().co_entidade == "16"
    )
    assert ingest_cells(datasets=["inse"], sheet_name="Outra") == [("13", 2, "V", "1")]


@pytest.mark.parametrize("size", [1, 90, 10_000])
def test_sheet_fragments_handle_namespace_prefix_and_unnumbered_rows(monkeypatch, size):
    monkeypatch.setattr(workbooks, "FRAGMENT_BYTES", size)
    cells_xml = '<x:c t="s"><x:v>0</x:v></x:c><x:c><x:v>7</x:v></x:c></x:row>'
    rows_xml = (
        f"<x:row>{cells_xml}<x:row ht='9' r='5'>{cells_xml}<x:row/><x:row>{cells_xml}"
    )
    sheet_xml = f'<x:worksheet xmlns:x="n"><x:sheetData>{rows_xml}</x:sheetData><x:rowBreaks/></x:worksheet>'
    template = zipfile.ZipFile(io.BytesIO(workbook({"S": {2: ["shared"]}})))
    members = {name: template.read(name) for name in template.namelist()} | {
        "xl/worksheets/sheet1.xml": sheet_xml
    }
    book = workbooks.open_workbook("a.xlsx", io.BytesIO(make_zip(members)))
    shared_strings = [
        item
        for fragment in workbooks.iter_shared_string_fragments(book)
        for item in fragment.strings().items()
    ]
    assert shared_strings == [(0, "shared")]
    fragments = workbooks.iter_sheet_fragments(book)
    expected_cells = {1: 0, 2: "7"}
    assert [row for fragment in fragments for row in fragment.rows()] == [
        (1, expected_cells),
        (5, expected_cells),
        (6, {}),
        (7, expected_cells),
    ]


def test_discards_all_records_from_partially_corrupt_files(
    spark, inputs, warehouse, piece_sizes
):
    xlsx_bytes = workbook(
        {"S": {1: ["CO_ESCOLA", "V"], **{n: [n, n] for n in range(2, 2_000)}}}
    )
    archive = zipfile.ZipFile(io.BytesIO(xlsx_bytes))
    # Corrupt two widely separated rows, and truncate the shapefile within its last record.
    corrupt_members = {
        name: re.sub(rb"<v>1?900</v>", b"<v>", archive.read(name))
        for name in archive.namelist()
    }
    shapefile = make_shapefile(
        [({"cd_mun": str(n)}, [box(0, 0, 1, 1)]) for n in range(30)]
    )
    truncated_shapefile = {**shapefile, "layer.shp": shapefile["layer.shp"][:-8]}
    add_files(
        inputs,
        "indicator_sheet",
        {"good.xlsx": xlsx_bytes, "bad.xlsx": make_zip(corrupt_members)},
        dataset="inse",
    )
    add_files(
        inputs,
        "boundary",
        {"good": make_zip(shapefile), "bad": make_zip(truncated_shapefile)},
        nivel="municipio",
    )
    assert indicator_workbook_ingest(spark, inputs.path, warehouse).count() == 1_998
    assert boundary_ingest(spark, inputs.path, warehouse).count() == 30
    for source in ("indicator_sheets", "boundaries"):
        assert warehouse.report.figures[f"rejected/{source}"] == {"rows": 1}


def test_census_theme_ingest_handles_differing_keys_and_schemas(
    spark, inputs, warehouse
):
    files = {
        "finest key": "CD_MUN;CD_setor;V01;Nota\n2507507;9;2,5;a\n3550308;25;1;b\n",
        "state column": "setor;cd_uf;v01;V02\n35;25;X;4\n25;250;1;1\n",
        "unfiltered": "BAIRRO;V03\n35;\n",
        "keyless": "V01\n1\n",
    }
    archives = {path: make_zip({"t.csv": text}) for path, text in files.items()}
    add_files(inputs, "census_theme", archives, nivel="setor", dataset="basico")
    add_files(
        inputs,
        "census_theme",
        {"not chosen": archives["unfiltered"]},
        nivel="bairro",
        dataset="basico",
    )
    result_df = census_theme_ingest(spark, inputs.path, warehouse, levels=["setor"])
    assert [tuple(row)[4:] for row in sorted(result_df.collect())] == [
        ("9", 1, 0, 2.5),
        ("35", 1, 1, 4),
        ("35", 0, 1, 0),
    ]
    assert {"nota", "v01", "v02", "v03", "cd_uf"} < set(
        warehouse.read("silver/census_themes/setor/basico").columns
    )
    assert warehouse.report.figures["census_themes"] == {
        "records_read": 5,
        "records_kept": 3,
    }
    assert read_rejection_reasons(warehouse, "census_themes") == {"keyless": "no_key"}

    add_files(
        inputs,
        "census_theme",
        dict.fromkeys(files, b""),
        nivel="setor",
        dataset="basico",
    )
    census_theme_ingest(spark, inputs.path, warehouse, levels=["setor"])
    assert warehouse.read("silver/census_themes/setor/basico").isEmpty()
    with pytest.raises(ValueError, match="Unknown theme: renda"):
        census_theme_ingest(spark, inputs.path, warehouse, themes=["renda"])


def test_assigns_holes_to_shells_and_reuses_complete_layers(spark, inputs, warehouse):
    west_shell = box(0, 0, 4, 4)[::-1]
    east_shell = box(5, 0, 9, 4)[::-1]
    hole = box(1, 1, 2, 2)
    features = [
        (
            {"cd_setor": "1", "nm_mun": " São  ", "area_km2": "3"},
            [hole, east_shell, west_shell],
        ),
        ({"cd_setor": "2"}, None),
    ]
    members = make_shapefile(features)
    files = {
        "good": make_zip(members),
        "cut": make_zip({**members, "layer.shp": members["layer.shp"][:-12]}),
        "projected": make_zip(make_shapefile(features, PLATE_CARREE_WKT)),
    }
    add_files(inputs, "boundary", files, nivel="setor", uf="PB")
    first_run = collect_by_key(
        boundary_ingest(spark, inputs.path, warehouse), "cd_area"
    )
    assert [
        (row["nm_mun"], row["rings"], row["max_lon"])
        for _, row in sorted(first_run.items())
    ] == [
        (" São", 3, 9),
        (None, 0, None),
    ]
    stored_row = collect_by_key(warehouse.read("silver/boundaries/setor"), "cd_area")[
        "1"
    ]
    assert stored_row["geometria"]["coordinates"] == [[east_shell], [west_shell, hole]]
    assert dict(stored_row["attributes"])["area_km2"] == "3"
    assert read_rejection_reasons(warehouse, "boundaries") == {
        "cut": "unreadable",
        "projected": "projected",
    }

    written_files = warehouse.read("silver/boundaries/setor").inputFiles()
    assert (
        collect_by_key(boundary_ingest(spark, inputs.path, warehouse), "cd_area")
        == first_run
    )
    assert warehouse.read("silver/boundaries/setor").inputFiles() == written_files

    add_files(inputs, "boundary", {"later": files["good"]}, nivel="setor", uf="PE")
    for refresh, reused_layers in (
        (False, ["municipio", "bairro", "unassigned"]),
        (True, []),
    ):
        assert boundary_ingest(spark, inputs.path, warehouse, refresh).count() == 4
        assert warehouse.report.figures["boundaries"]["reused_layers"] == reused_layers


def test_reprojects_shapefiles_to_geographic_coordinates(spark, inputs, warehouse):
    metres_per_degree = 111_319.490793
    features = [
        (
            {"cd_mun": "1"},
            [box(*(degrees * metres_per_degree for degrees in (-36, -8, -35, -7)))],
        )
    ]
    files = {
        "known": make_zip(make_shapefile(features, PLATE_CARREE_WKT)),
        "unknown": make_zip(
            make_shapefile(features, PLATE_CARREE_WKT.replace("Plate_Carree", "Fuller"))
        ),
    }
    add_files(inputs, "boundary", files, nivel="municipio", uf="PB")
    (row,) = reproject_boundaries(spark, inputs.path, warehouse).collect()
    assert (row.min_lon, row.min_lat, row.max_lon, row.max_lat) == pytest.approx(
        (-36, -8, -35, -7)
    )
    assert (row.source, row.status) == ("landed_files", "ok")
    assert (row.mean_lon, row.mean_lat) == pytest.approx((-35.6, -7.6))
    assert read_rejection_reasons(warehouse, "reprojected_boundaries") == {
        "unknown": "projected"
    }
    assert boundary_ingest(spark, inputs.path, warehouse).isEmpty()


def test_reports_geometry_with_out_of_bounds_vertex(spark, inputs, warehouse):
    features = [
        ({"cd_mun": "1"}, [box(0, 0, 9, 5e7)]),
        ({"cd_mun": "2"}, [box(0, 0, 9, 9)]),
    ]
    archive = make_zip(make_shapefile(features, PLATE_CARREE_WKT))
    inputs.add("landed_files", [])
    inputs.add(
        "projected_archives",
        [{"file_path": "a", "nivel": "municipio", "content": archive}],
    )
    actual = collect_by_key(
        reproject_boundaries(spark, inputs.path, warehouse), "cd_area"
    )
    assert [
        (row["status"], row["vertices"], row["min_lon"])
        for row in map(actual.get, "12")
    ] == [
        ("unmappable", 5, None),
        ("ok", 5, 0),
    ]
    stored_rows = collect_by_key(
        warehouse.read("silver/reprojected/municipio"), "cd_area"
    )
    assert stored_rows["1"]["geometria"] is None and stored_rows["2"]["geometria"]
    assert warehouse.report.messages("error") == [
        "1 outline(s) have a vertex that is no place on earth"
    ]


def test_postal_lookup_ingest_enforces_schema(spark, inputs, warehouse):
    entries = [
        {"cep": 1234, "id_mundv": 25, "latitude": -999},
        7,
        {"bairro": "keyless"},
        {"cep": "00001234"},
    ]
    entries += [{"cep": "123456789", "latitude": "north", "bairro": " São "}]
    add_files(
        inputs,
        "postal",
        {"a": json.dumps(entries, indent=1).encode(), "b": b'{"cep": 5}', "c": b"[]"},
    )
    actual = collect_by_key(postal_lookup_ingest(spark, inputs.path, warehouse), "cep")
    assert {
        cep: (row["id_mundv"], row["latitude"], row["bairro"])
        for cep, row in actual.items()
    } == {
        "00001234": ("25", -999, None),
        "123456789": (None, None, " São "),
    }
    assert read_rejection_reasons(warehouse, "postal_codes") == {"b": "unreadable"}


def test_audit_reports_first_problem_per_file(spark, inputs):
    shapefile = make_shapefile([])
    xlsx_bytes = workbook({"S": {}})
    cases = [
        ("postal", "again", b"", "superseded"),
        ("boundary", "again", make_zip(shapefile), "ok"),
        (
            "boundary",
            "a",
            make_zip({**shapefile, "layer.prj": PLATE_CARREE_WKT}),
            "projected",
        ),
        (
            "boundary",
            "b",
            make_zip({"layer.shp": b"", "layer.prj": PLATE_CARREE_WKT}),
            "no_member",
        ),
        (
            "school_census",
            "c",
            make_zip({"basica/notes.csv": "", "basica.txt": ""}),
            "no_member",
        ),
        ("school_census", "d", make_zip({"Basica.csv": ""}), "ok"),
        ("census_theme", "e", b"<html>", "unreadable"),
        ("census_theme", "f", b"", "empty"),
        ("indicator_sheet", "g.xlsx", xlsx_bytes, "ok"),
        ("indicator_sheet", "g.zip", xlsx_bytes, "no_member"),
        ("indicator_sheet", "h.xlsx", make_zip({"h.xlsx": xlsx_bytes}), "no_member"),
        ("postal", "i", b' [1, {"a": null}]\n', "ok"),
        *(
            ("postal", f"j{index}", content, "unreadable")
            for index, content in enumerate(
                [
                    b" ",
                    b"{}",
                    b"[1",
                    b"[1] x",
                    b"[1],[2]",
                    b"[1]]",
                    b'["\xe3"]',
                    b"['a']",
                    b"null",
                    b'"[]"',
                ]
            )
        ),
    ]
    inputs.add(
        "landed_files",
        [dict(zip(("kind", "file_path", "content"), case)) for case in cases],
    )
    actual = sorted(landed_archive_audit(spark, inputs.path).collect())
    assert [(row.size_bytes, row.status) for row in actual] == [
        (len(case[2]), case[3]) for case in cases
    ]
