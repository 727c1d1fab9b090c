"""Tests for Excel I/O, covering our own workbooks and the layout spreadsheet applications save."""

from datetime import date, datetime
from zipfile import ZipFile

import pytest

from cardloom.sources.sheet_xml import Workbook
from cardloom.sources.workbooks import read_workbooks, write_workbooks
from tests.support import assert_same_rows, at, make_dataframe, values

COLUMNS = {
    "id": "bigint",
    "date": "timestamp_ntz",
    "day": "date",
    "sum": "double",
    "note": "string",
}

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def test_round_trip_preserves_all_values(spark, tmp_path):
    # Synthetic values at and beyond the limits of Excel numbers and XML text.
    edge_case_rows = [
        (1, at("03-10 02:30:01"), date(2024, 2, 29), 0.1, "0007"),
        (
            -(2**63),
            at("03-01 00:00:00.000001"),
            date(1900, 1, 1),
            1e-30,
            " <a> & _x0041_\r\n\x00",
        ),
        (
            2**63 - 1,
            datetime(9999, 12, 31, 23, 59, 59),
            date(9999, 12, 31),
            float("nan"),
            "𝔘",
        ),
        (None, datetime(1850, 1, 1), None, -float("inf"), None),
        (0, at("03-01 23:59:59.999"), date(1900, 3, 1), 1.5e300, "ж" * 20_000),
    ]
    df = make_dataframe(spark, COLUMNS, edge_case_rows)
    folder = tmp_path / "table.xlsx"
    write_workbooks(df.coalesce(1), str(folder), rows_each=2)
    workbook_paths = sorted(folder.glob("part-*"))
    assert [(path.suffix, ZipFile(path).testzip()) for path in workbook_paths] == [
        (".xlsx", None)
    ] * 3
    assert all(ZipFile(path).comment == b"\n" for path in workbook_paths)
    assert_same_rows(read_workbooks(spark, str(folder), COLUMNS).drop("sheet_row"), df)


def test_empty_table_writes_single_header_only_workbook(spark, tmp_path):
    write_workbooks(make_dataframe(spark, COLUMNS, []), str(tmp_path / "empty"))
    (path,) = (tmp_path / "empty").glob("part-*")
    assert list(Workbook(path.read_bytes()).rows()) == [
        [("text", name) for name in COLUMNS]
    ]


@pytest.mark.parametrize(("is_1904", "day_number"), [(0, 45352), (1, 43890)])
def test_external_workbook_columns_are_resolved_by_header(
    spark, tmp_path, is_1904, day_number
):
    shared_strings = [
        "note",
        "date",
        "id",
        "sum",
        "</t><r><t>rich </t></r><r><t>text</t></r><t>",
    ]
    shared_strings_xml = "".join(f"<si><t>{text}</t></si>" for text in shared_strings)
    parts = {
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}><workbookPr date1904="{is_1904}"/>
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships><Relationship Id="a" Target="other.xml"/>
            <Relationship Id="b" Target="/xl/first.xml"/></Relationships>""",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/first.xml": f"""<worksheet {_MAIN_XMLNS}><sheetData>
            <row><c r="B1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>
                <c r="D1" t="s"><v>2</v></c><c r="AA1" t="s"><v>3</v></c></row>
            <row><c r="B2" t="s"><v>4</v></c><c r="C2"><v>{day_number}.4166666666</v></c>
                <c r="D2"><v>4.53E+9</v></c><c r="AA2"><f>1+0.5</f><v>1.5</v></c></row>
            <row><c r="B3"/></row>
            <row><c r="B4"><v>4.2E+15</v></c><c r="D4"><v>1.5</v></c>
                <c r="AA4" t="e"><v>#DIV/0!</v></c></row>
            </sheetData></worksheet>""",
    }
    with ZipFile(tmp_path / "book.xlsx", "w") as workbook_zip:
        for name, content in parts.items():
            workbook_zip.writestr(name, content)
    assert values(
        read_workbooks(spark, workbook_zip.filename, COLUMNS), "sheet_row", *COLUMNS
    ) == [
        (0, 4_530_000_000, at("03-01 10:00"), None, 1.5, "rich text"),
        (1, None, None, None, None, "4200000000000000"),
    ]
