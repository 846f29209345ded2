"""Report file builders and a plain Python reference parser for cross-checking results."""

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from caretally.sources.layouts import ALL_LAYOUTS, LAYOUTS_BY_TABLE

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class NumericCell(str):
    """A numeric cell whose text is stored verbatim."""


def build_workbook(rows, inline=False):
    """Build an xlsx file from ``{row number: {column letter: value}}``, with a decoy sheet first in the archive."""
    shared_strings = []

    def render_text_runs(text):
        runs = (
            f'<r><t xml:space="preserve">{escape(half)}</t></r>'
            for half in (text[:2], text[2:])
        )
        return "".join(runs) + "<rPh><t>phonetic guide</t></rPh>"

    def render_cell(address, value):
        if isinstance(value, (NumericCell, int, float)):
            return f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return (
                f'<c r="{address}" t="inlineStr"><is>{render_text_runs(value)}</is></c>'
            )
        shared_strings.append(f"<si>{render_text_runs(value)}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(sheet_rows):
        row_elements = (
            f'<row r="{row_number}">{"".join(render_cell(f"{letter}{row_number}", value) for letter, value in cells.items())}</row>'
            for row_number, cells in sheet_rows.items()
        )
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'

    def render_relationships(*targets):
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        relationships = (
            template.format(index, _RELATIONSHIPS_NS, rel_type, target)
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    sheets = '<sheet name="Data" r:id="r1"/><sheet name="Notes" r:id="r0"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet({50: {"A": "decoy", "C": "decoy"}}),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_report_workbook(report, records, extra_headers=()):
    """Build a valid workbook for a report, with one data row per dict of field values.

    Values for extra columns are keyed by the header's index in ``extra_headers``.
    """
    layout = ALL_LAYOUTS[report]
    headers = {field.name: field.place for field in layout.fields} | dict(
        enumerate(extra_headers)
    )
    column_letters = (
        dict(zip(headers, ascii_uppercase)) if layout.header_row else headers
    )
    rows = {
        1: {"A": "banner"},
        2: {column_letters[name]: header for name, header in headers.items()},
    }
    for row_number, record in enumerate(records, layout.first_data_row):
        rows[row_number] = {
            column_letters[name]: value for name, value in record.items()
        }
    if layout.footer_rows:
        rows[layout.first_data_row + len(records) + layout.footer_rows - 1] = {
            "C": "signature"
        }
    return build_workbook(rows)


def read_files(input_dir, table_name="report_files"):
    """Read the landed files as dicts with a ``verdict``, a ``missing`` header count and typed ``rows`` by row number."""
    files = pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()
    layouts = LAYOUTS_BY_TABLE[table_name]
    return [
        file
        | {"missing": None, "rows": None}
        | _read(layouts, file["report"], file["content"])
        for file in files
    ]


def get_valid_files_by_feed(files, report, since=datetime.min):
    """Return a report's valid files grouped by feed, newest first."""
    files_by_feed = {}
    for file in sorted(
        files, key=lambda file: (file["loaded_at"], file["file_id"]), reverse=True
    ):
        if (
            file["report"] == report
            and file["verdict"] == "ok"
            and file["loaded_at"] >= since
        ):
            files_by_feed.setdefault(file["source"], []).append(file)
    return list(files_by_feed.values())


def _read(layouts, report, content):
    if report not in layouts:
        return {"verdict": "unknown_report"}
    if not content:
        return {"verdict": "empty"}
    layout = layouts[report]
    try:
        cells = (
            _read_csv_cells(content)
            if report == "visits"
            else _read_sheet_cells(content)
        )
    except (UnicodeDecodeError, zipfile.BadZipFile):
        return {"verdict": "undecodable"}

    columns, headers = {field: field.place for field in layout.fields}, []
    if layout.header_row is not None:
        headers = [
            (text.strip(" "), column)
            for (row, column), text in cells.items()
            if row == layout.header_row
        ]
        columns = {
            field: next(
                (column for text, column in headers if text == field.place), None
            )
            for field in layout.fields
        }
        if None in columns.values():
            return {
                "verdict": "missing_header",
                "missing": list(columns.values()).count(None),
                "headers": headers,
            }
    last_data_row = max((row for row, _ in cells), default=0) - layout.footer_rows
    rows = {
        row_number: {
            field.name: _parse_value(field.kind, cells.get((row_number, column)))
            for field, column in columns.items()
        }
        for row_number in range(layout.first_data_row, last_data_row + 1)
        if any((row_number, column) in cells for column in columns.values())
    }
    return {"verdict": "ok", "rows": rows, "headers": headers}


def _read_csv_cells(content):
    records = [
        record
        for record in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if record
    ]
    valid_records = (
        (row_number, record)
        for row_number, record in enumerate(records)
        if len(record) == len(records[0])
    )
    return {
        (row_number, column): text
        for row_number, record in valid_records
        for column, text in enumerate(record)
        if text
    }


def _read_sheet_cells(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(element, tag):
        nodes = (
            node
            for node in element.getElementsByTagName(tag)
            if node.parentNode.tagName != "rPh"
        )
        return "".join(child.data for node in nodes for child in node.childNodes)

    first_sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    readers = {
        "s": lambda cell: shared_strings[int(extract_text(cell, "v"))],
        "inlineStr": lambda cell: extract_text(cell, "t"),
        "": lambda cell: NumericCell(extract_text(cell, "v")),
    }
    cells = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        column, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        cells[int(row_number), column] = readers[cell.getAttribute("t")](cell)
    return {position: text for position, text in cells.items() if text}


def _parse_value(field_type, text):
    if text is None or field_type == "text":
        return text and str(text)
    if field_type == "year":
        return int(text) if re.fullmatch("[0-9]{1,4}", text) else None
    if field_type in ("whole", "number"):
        try:
            value = Decimal(text)
        except InvalidOperation:
            return None
        return (
            float(value)
            if field_type == "number"
            else int(value) if value == int(value) else None
        )
    timestamp = _parse_timestamp(field_type, text)
    return timestamp.date() if timestamp and field_type.endswith("date") else timestamp


def _parse_timestamp(field_type, text):
    if isinstance(text, NumericCell):
        return datetime(1899, 12, 30) + timedelta(seconds=round(float(text) * 86400))
    lenient_formats = ["%d.%m.%Y %H:%M:%S", "%Y-%m-%d", "%d.%m.%Y %H:%M", "%d.%m.%Y"]
    for fmt in {"text_time": lenient_formats[:1], "iso_date": lenient_formats[1:2]}.get(
        field_type, lenient_formats
    ):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None
