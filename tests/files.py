"""Builders for test files in the source agencies' formats. All test data is synthetic."""

import io
import struct
import zipfile
from itertools import accumulate
from xml.sax.saxutils import escape

GRS80_WKT = (
    'GEOGCS["SIRGAS",DATUM["SIRGAS",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
    'UNIT["Degree",0.01745]]'
)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_zip(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive, encoding text members as Latin-1."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(
                name, content.encode("latin-1") if isinstance(content, str) else content
            )
    return buffer.getvalue()


def make_csv(rows: list[dict]) -> str:
    """Serialize records as fully quoted, semicolon-delimited CSV with an uppercase header."""
    columns = list(dict.fromkeys(name for row in rows for name in row))
    lines = [
        [name.upper() for name in columns],
        *([row.get(name) or "" for name in columns] for row in rows),
    ]
    return "".join(
        ";".join('"' + v.replace('"', '""') + '"' for v in line) + "\r\n"
        for line in lines
    )


def workbook(sheets: dict[str, dict[int, list]]) -> bytes:
    """Build an XLSX file from each sheet's rows, keyed by row number.

    Text cells alternate between shared and inline strings. Worksheet parts are numbered in
    reverse, so the first sheet of a multi-sheet workbook is not ``sheet1.xml``.
    """
    shared_strings = []
    parts = {}
    sheets_xml = ""
    rels_xml = ""

    def render_cell(row: int, column: int, value: object) -> str:
        ref = f"{chr(64 + column // 26) if column >= 26 else ''}{chr(65 + column % 26)}{row}"
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{ref}"><v>{value}</v></c>'
        if (row + column) % 2:
            return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    for index, (title, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        body = "".join(
            f'<row r="{row_no}">{"".join(render_cell(row_no, *item) for item in enumerate(values))}</row>'
            for row_no, values in rows.items()
        )
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="{title}" sheetId="{index + 1}" r:id="r{index}"/>'
        rels_xml += f'<Relationship Id="r{index}" Target="{part}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    return make_zip({name: text.encode() for name, text in parts.items()})


def make_shapefile(
    features: list[tuple[dict, list | None]], crs_wkt: str = GRS80_WKT
) -> dict[str, bytes | str]:
    """Build the .shp, .dbf and .prj files of a polygon shapefile from (attributes, rings) pairs."""
    fields = list(
        dict.fromkeys(name for attributes, _ in features for name in attributes)
    )
    dbf = struct.pack(
        "<B3xIHH20x", 3, len(features), 33 + 32 * len(fields), 1 + 60 * len(fields)
    )
    dbf += b"".join(
        struct.pack("11sc4xB15x", name.upper().encode(), b"C", 60) for name in fields
    )
    dbf += b"\r"
    shp_records = b""
    for record_no, (attributes, rings) in enumerate(features, 1):
        dbf += (
            " " + "".join((attributes.get(name) or "").ljust(60) for name in fields)
        ).encode("latin-1")
        body = struct.pack("<i", 0)
        if rings is not None:
            *ring_offsets, num_points = accumulate(map(len, rings), initial=0)
            coords = [value for ring in rings for vertex in ring for value in vertex]
            body = struct.pack(
                f"<i32xii{len(rings)}i{2 * num_points}d",
                5,
                len(rings),
                num_points,
                *ring_offsets,
                *coords,
            )
        shp_records += struct.pack(">ii", record_no, len(body) // 2) + body
    header = struct.pack(">i20xi", 9994, 50 + len(shp_records) // 2) + struct.pack(
        "<ii64x", 1000, 5
    )
    return {"layer.shp": header + shp_records, "layer.dbf": dbf, "layer.prj": crs_wkt}
