"""Stream raw cell values from a single sheet of an XLSX workbook."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import takewhile
from string import digits
from typing import IO, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from tractwise.sources.archives import UnusableFileError, find_member, verify_archive

WORKBOOK_PART = "xl/workbook.xml"
_RELATIONSHIPS_PART = "xl/_rels/workbook.xml.rels"
_SHARED_STRINGS_PART = "xl/sharedStrings.xml"

FRAGMENT_BYTES = 1 << 21
# Nested workbooks above this size are decompressed again for each part instead of held in memory.
_NESTED_BYTES = 64 << 20

_SHEET_DATA_START_PATTERN = re.compile(rb"<((?:\w+:)?)sheetData\s*>")
_SHARED_STRINGS_START_PATTERN = re.compile(rb"<((?:\w+:)?)sst\b[^>]*>")
_ROW_ATTRIBUTES_PATTERN = rb"""\b(?:[^>]*?\sr=["'](\d+))?"""
_SHARED_STRING_PATTERN = re.compile(rb"<(?:\w+:)?si[\s/>]")
_SHARED_STRING_CELL_PATTERN = re.compile(rb"""s["'][^<>]*>\s*<(?:\w+:)?v>\s*(\d+)""")

Cells = dict[int, str | int | None]
"""A row's cells keyed by column number. Each value is raw text or a shared string index."""


class XmlFragment(NamedTuple):
    """A standalone XML document holding consecutive sheet rows or shared strings."""

    xml: bytes
    before: int
    """Offset from the preceding fragments: their last row number or shared string count."""

    def rows(self) -> Iterator[tuple[int, Cells]]:
        """Yield the 1-based row number and the cells of each row."""
        row_number = self.before
        parse_column = cache(_parse_column_number)
        for row in _iter_elements(io.BytesIO(self.xml), "row"):
            row_number = int(row.get("r", row_number + 1))
            namespace = row.tag.removesuffix("row")
            cells, column, value_tag = {}, 0, f"{namespace}v"
            for cell in row.findall(f"{namespace}c"):
                column = parse_column(cell.get("r", "").rstrip(digits)) or column + 1
                cell_type = cell.get("t")
                text = cell.findtext(value_tag)
                if (
                    cell_type == "inlineStr"
                    and (inline := cell.find(f"{namespace}is")) is not None
                ):
                    text = _extract_text(inline)
                cells[column] = int(text) if cell_type == "s" and text else text
            yield row_number, cells

    def row(self, number: int) -> Cells:
        """Return a row's cells, or an empty dict if it is absent. Stops parsing past that row."""
        return dict(takewhile(lambda row: row[0] <= number, self.rows())).get(
            number, {}
        )

    def string_numbers(self) -> set[int]:
        """Return the shared string indices that the rows reference, without parsing the XML."""
        return set(map(int, set(_SHARED_STRING_CELL_PATTERN.findall(self.xml))))

    def strings(self) -> dict[int, str]:
        """Return the shared strings keyed by index."""
        texts = [
            _extract_text(item) for item in _iter_elements(io.BytesIO(self.xml), "si")
        ]
        if len(texts) != len(_SHARED_STRING_PATTERN.findall(self.xml)):
            raise ValueError("the shared strings cannot be numbered")
        return dict(enumerate(texts, self.before))


def open_workbook(file_path: str, stream: IO[bytes]) -> zipfile.ZipFile:
    """Open a standalone XLSX file, or the first workbook inside a ZIP archive."""
    archive = zipfile.ZipFile(stream)
    if not file_path.endswith(".xlsx"):
        member = find_member(archive, ".xlsx")
        fits_in_memory = member.file_size <= _NESTED_BYTES
        verify_archive(archive, but=member if fits_in_memory else None)
        stream = (
            io.BytesIO(archive.read(member)) if fits_in_memory else archive.open(member)
        )
        archive = zipfile.ZipFile(stream)
    if WORKBOOK_PART not in archive.namelist():
        raise UnusableFileError("no_member")
    return archive


def iter_sheet_fragments(
    workbook: zipfile.ZipFile, sheet_name: str | None = None
) -> Iterator[XmlFragment]:
    """Split the named sheet (by default, the first) into fragments without parsing its cells."""
    sheet = workbook.getinfo(_find_sheet_part(workbook, sheet_name))
    last_row = 0
    verify_archive(workbook, but=sheet)
    with workbook.open(sheet) as stream:
        for xml in _split_xml_part(
            stream, _SHEET_DATA_START_PATTERN, b"row", [b"sheetData", b"worksheet"]
        ):
            yield XmlFragment(xml, last_row)
            last_row = _get_last_row_number(xml, last_row)


def iter_shared_string_fragments(workbook: zipfile.ZipFile) -> Iterator[XmlFragment]:
    """Split the shared string table into fragments without parsing the strings."""
    if _SHARED_STRINGS_PART in workbook.namelist():
        with workbook.open(_SHARED_STRINGS_PART) as stream:
            offset = 0
            for xml in _split_xml_part(
                stream, _SHARED_STRINGS_START_PATTERN, b"si", [b"sst"]
            ):
                yield XmlFragment(xml, offset)
                offset += len(_SHARED_STRING_PATTERN.findall(xml))


def _get_last_row_number(xml: bytes, number: int) -> int:
    """Return the fragment's last row number, continuing from ``number``.

    A row without an explicit number takes the previous row's number plus one.
    """
    if start_match := _SHEET_DATA_START_PATTERN.search(xml):
        for row_attr in re.findall(
            b"<" + start_match[1] + b"row" + _ROW_ATTRIBUTES_PATTERN, xml
        ):
            number = int(row_attr or number + 1)
    return number


def _split_xml_part(
    stream: IO[bytes], start: re.Pattern, item: bytes, parent_tags: list[bytes]
) -> Iterator[bytes]:
    """Split an XML part into documents of complete items, each repeating the original header."""
    buffer = stream.read(FRAGMENT_BYTES)
    while chunk := stream.read(FRAGMENT_BYTES):
        if match := start.search(buffer):
            items, end_tag, remainder = buffer.rpartition(b"</%b%b>" % (match[1], item))
            if end_tag:
                yield items + end_tag + b"".join(
                    b"</%b%b>" % (match[1], tag) for tag in parent_tags
                )
                buffer = buffer[: match.end()] + remainder
        buffer += chunk
    yield buffer


def _find_sheet_part(workbook: zipfile.ZipFile, sheet_name: str | None) -> str:
    """Return the archive path of the named sheet, or of the first sheet if no name is given.

    Sheet order comes from the workbook's sheet list, not from the part file names.
    """
    relationships = ElementTree.fromstring(workbook.read(_RELATIONSHIPS_PART))
    targets = {rel.get("Id"): rel.get("Target", "") for rel in relationships}
    workbook_root = ElementTree.fromstring(workbook.read(WORKBOOK_PART))
    for sheet in workbook_root.iterfind("{*}sheets/{*}sheet"):
        if sheet_name in (None, sheet.get("name")):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            return posixpath.normpath(
                posixpath.join("/xl", targets[attributes["id"]])
            ).lstrip("/")
    raise UnusableFileError("no_member")


def _iter_elements(stream: IO[bytes], name: str) -> Iterator[Element]:
    """Yield each element with the given local name, then clear it to limit memory usage."""
    tag_suffix = "}" + name
    for _, element in ElementTree.iterparse(stream):
        if element.tag.endswith(tag_suffix) or element.tag == name:
            yield element
            element.clear()


def _extract_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    elements = [item, *item.findall(f"{namespace}r")]
    return "".join(element.findtext(f"{namespace}t", "") for element in elements)


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
