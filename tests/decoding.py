"""In-memory reference readers for ``landed_files``, used to validate the distributed scans."""

import csv
import html
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from tractwise.sources.schemas import SCHOOL_COLUMNS

STATES = "MA PI CE RN PB PE AL SE BA".split()
_HEADER_ROWS = {"inse": 1, "dsu": 10, "ideb": 10, "afd": 11, "ied": 11, "icg": 11}


def landed(folder: Path, kind: str, current_only: bool = True) -> list[dict]:
    files = sorted(
        pq.read_table(folder / "landed_files.parquet").to_pylist(),
        key=lambda f: f["file_id"],
    )
    latest = {file["file_path"]: file for file in files}
    return [
        f
        for f in files
        if f["kind"] == kind and (latest[f["file_path"]] is f or not current_only)
    ]


def read_zip_member(content: bytes, pattern: str) -> bytes:
    """Read the first ZIP member whose name matches ``pattern``, or empty bytes if there is none."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return b""
    archive = zipfile.ZipFile(io.BytesIO(content))
    return next(
        (archive.read(name) for name in archive.namelist() if re.search(pattern, name)),
        b"",
    )


def read_csv_records(data: bytes) -> Iterator[tuple[int, dict]]:
    reader = csv.DictReader(
        io.StringIO(data.decode("latin-1"), newline=""), delimiter=";", restkey=""
    )
    for record_no, row in enumerate(reader, 1):
        yield record_no, {
            name.lower(): value or None for name, value in row.items() if name
        }


def read_school_records(folder: Path, current_only: bool = True) -> list[dict]:
    return [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            **{name: row.get(name) for name in SCHOOL_COLUMNS},
        }
        for file in landed(folder, "school_census", current_only)
        for record_no, row in read_csv_records(
            read_zip_member(file["content"], r"(?i:basica)[^/]*\.csv$")
        )
        if (row.get("no_regiao") or "").upper() == "NORDESTE"
    ]


def read_theme_records(folder: Path) -> Iterator[dict]:
    for file in landed(folder, "census_theme"):
        for record_no, row in read_csv_records(
            read_zip_member(file["content"], r"\.csv$")
        ):
            area_code = next(
                row[name]
                for name in ("cd_setor", "setor", "cd_bairro", "cd_mun")
                if name in row
            )
            if re.match("2[1-9]", row.get("cd_uf", area_code) or ""):
                lineage = {"file_id": file["file_id"], "record_no": record_no}
                yield {
                    **lineage,
                    "nivel": file["nivel"],
                    "tema": file["dataset"],
                    "cd_area": area_code,
                    **row,
                }


def read_sheet_records(folder: Path) -> Iterator[tuple[dict, int, dict]]:
    """Yield ``(file, row number, cells by header)`` for each public school row in the region."""
    for file in landed(folder, "indicator_sheet"):
        xlsx = (
            file["content"]
            if file["file_path"].endswith(".xlsx")
            else read_zip_member(file["content"], r"\.xlsx$")
        )
        shared_strings = re.findall(
            r"<si>(.*?)</si>",
            read_zip_member(xlsx, "sharedStrings").decode(),
            re.DOTALL,
        )
        rows = {}
        sheet_paths = re.findall(
            r'Id="rId1".*?Target="(.*?)"',
            read_zip_member(xlsx, "workbook.xml.rels").decode(),
        )
        sheet_xml = (
            read_zip_member(xlsx, sheet_paths[0]).decode() if sheet_paths else ""
        )
        for column, row, attrs, body in re.findall(
            r'<c r="([A-Z]+)(\d+)"([^/>]*)>(.*?)</c>', sheet_xml, re.DOTALL
        ):
            markup = shared_strings[int(body[3:-4])] if 't="s"' in attrs else body
            rows.setdefault(int(row), {})[column] = html.unescape(
                re.sub("<.*?>", "", markup)
            )
        header_row = _HEADER_ROWS.get((file["dataset"] or "").split("_")[0], 9)
        for row_no in (row_no for row_no in rows if row_no > header_row):
            cells = {
                re.sub("^(ID|CO)_ESCOLA$", "CO_ENTIDADE", name): (
                    None if text == "--" else text
                )
                for column, name in rows.get(header_row, {}).items()
                for text in [rows[row_no].get(column)]
            }
            is_public = cells.get("NO_DEPENDENCIA", "Federal") in (
                "Federal",
                "Estadual",
                "Municipal",
            )
            if (
                cells.get("CO_ENTIDADE")
                and cells.get("SG_UF", "PB") in STATES
                and is_public
            ):
                yield file, row_no, cells


def read_boundary_records(folder: Path) -> Iterator[dict]:
    """Yield each shapefile record's attributes and flattened ``rings`` (geographic CRS only)."""
    for file in landed(folder, "boundary"):
        shp, dbf, prj = (
            read_zip_member(file["content"], rf"\.{ext}$")
            for ext in ("shp", "dbf", "prj")
        )
        if not prj.startswith(b"GEOGCS"):
            continue
        num_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
        field_widths = {
            dbf[pos : pos + 11].strip(b"\0").decode().lower(): dbf[pos + 16]
            for pos in range(32, header_size - 1, 32)
        }
        offset = 100
        for index in range(num_records):
            values = struct.unpack_from(
                "x" + "".join(f"{n}s" for n in field_widths.values()),
                dbf,
                header_size + index * record_size,
            )
            record = {
                name: value.decode("latin-1").rstrip(" ") or None
                for name, value in zip(field_widths, values)
            }
            rings = []
            if shp[offset + 8]:
                num_parts, num_points = struct.unpack_from("<ii", shp, offset + 44)
                unpacked = struct.unpack_from(
                    f"<{num_parts}i{2 * num_points}d", shp, offset + 52
                )
                vertices = list(
                    zip(unpacked[num_parts::2], unpacked[num_parts + 1 :: 2])
                )
                rings = [
                    vertices[a:b]
                    for a, b in pairwise([*unpacked[:num_parts], num_points])
                ]
            offset += 8 + 2 * struct.unpack_from(">i", shp, offset + 4)[0]
            area_code = record.get(f"cd_{file['nivel']}".replace("municipio", "mun"))
            lineage = {"file_id": file["file_id"], "record_no": index + 1}
            yield {
                **lineage,
                "nivel": file["nivel"],
                "uf": file["uf"],
                "cd_area": area_code,
                **record,
                "rings": rings,
            }


def read_postal_objects(folder: Path) -> Iterator[dict]:
    for file in landed(folder, "postal"):
        try:
            yield from json.loads(file["content"].decode())
        except ValueError:
            continue
