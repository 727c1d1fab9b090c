"""Serialize and parse the first sheet of an ``.xlsx`` file, which is XML in a zip archive.

This code runs inside tasks and treats cell values as text; type conversion is done in Spark.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator, Sequence
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Static workbook parts, excluding the worksheet. Style 1 formats dates, style 2 timestamps.
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">
        <Default Extension="rels"
            ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
        </Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
        </Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>
        </Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
        <numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>
        <fonts><font/></fonts><fills><fill><patternFill patternType="none"/></fill></fills>
        <borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>
        <cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/>
            <xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}

# Cell XML templates by type code: string, number, date, timestamp or empty.
_CELL_TEMPLATES = {
    "s": '<c r="{}" t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>',
    "n": '<c r="{}"><v>{}</v></c>',
    "d": '<c r="{}" s="1"><v>{}</v></c>',
    "t": '<c r="{}" s="2"><v>{}</v></c>',
    "": "",
}

# XML-unsafe characters are escaped as _xHHHH_, as is any underscore that could start an escape.
_NEEDS_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def serialize_workbook(rows: Iterable[Sequence[str]], comment: bytes = b"") -> bytes:
    """Serialize rows to ``.xlsx`` bytes. Each cell is a one-letter type code plus its text."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        archive.comment = comment
        for name, content in _FIXED_PARTS.items():
            archive.writestr(name, content)
        with io.TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8"
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>')
            for row_num, row in enumerate(rows, start=1):
                cells = "".join(
                    _CELL_TEMPLATES[cell[:1]].format(
                        f"{_to_column_letters(index)}{row_num}", _escape_text(cell[1:])
                    )
                    for index, cell in enumerate(row)
                )
                sheet.write(f'<row r="{row_num}">{cells}</row>')
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()


class Workbook:
    """A workbook reader. Serial dates use the 1904 date system if ``is_1904``, otherwise 1900."""

    def __init__(self, content: bytes):
        self._zip = ZipFile(io.BytesIO(content))
        workbook = fromstring(self._zip.read("xl/workbook.xml"))
        relationships = fromstring(self._zip.read("xl/_rels/workbook.xml.rels"))
        sheet_rel_id = workbook.find("{*}sheets/{*}sheet").get(
            f"{{{_RELATIONSHIPS_NS}}}id"
        )
        target = relationships.find(f"*[@Id='{sheet_rel_id}']").get("Target")
        self._sheet = target[1:] if target.startswith("/") else f"xl/{target}"
        properties = workbook.find("{*}workbookPr")
        self.is_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def rows(self) -> Iterator[list[tuple[str, str] | None]]:
        """Yield the first sheet's non-blank rows as (type, value) cells, starting at column A."""
        shared_strings = [
            _text(item) for item in self._elements("xl/sharedStrings.xml", "si")
        ]
        for row in self._elements(self._sheet, "row"):
            cells = []
            for cell in row:
                cells += [None] * (
                    _place(cell.get("r", "").rstrip("0123456789")) - len(cells)
                )
                cells.append(_parse_cell(cell, shared_strings))
            if any(cell and cell[1] for cell in cells):
                yield cells

    def _elements(self, part: str, tag: str) -> Iterator[Element]:
        if part in self._zip.namelist():
            qualified_tag = f"{{{_MAIN_NS}}}{tag}"
            for _, element in iterparse(self._zip.open(part)):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()


def _parse_cell(cell: Element, shared_strings: list[str]) -> tuple[str, str]:
    cell_type = cell.get("t", "n")
    value = cell.findtext(f"{{{_MAIN_NS}}}v", "")
    if cell_type == "inlineStr":
        value = _text(cell)
    elif cell_type == "s" and value:
        value = shared_strings[int(value)]
    return {"n": "number", "e": "error", "b": "boolean"}.get(cell_type, "text"), value


def _text(element: Element) -> str:
    text = "".join(run.text or "" for run in element.iter(f"{{{_MAIN_NS}}}t"))
    return _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)


def _escape_text(text: str) -> str:
    return escape(_NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text))


def _to_column_letters(index: int) -> str:
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _place(letters: str) -> int:
    return (
        26 * (_place(letters[:-1]) + 1) + ord(letters[-1]) - ord("A") if letters else -1
    )
