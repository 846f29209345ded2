"""Parse workbook bytes into cells, the only step of report loading that has no built-in Spark function.

This runs inside tasks, one file at a time, and returns raw text. Type casting, file selection and all
later steps are done by Spark in ``caretally.sources.reports``. Rows are streamed, so a task holds the
compressed file and its shared strings in memory, but never the whole sheet.
"""

import io
import lzma
import posixpath
import zipfile
import zlib
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from xml.etree import ElementTree

from caretally.sources.layouts import Layout

OK = "ok"

# Record types of an unpacked file, stored in the "line" field.
FILE, ROW, MALFORMED = "file", "row", "malformed"

# Rows are emitted only after the whole sheet is validated. Up to this many are buffered; a longer sheet is read twice.
HELD_ROWS = 5_000

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives and documents.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# (row number, {column index: (text, is_numeric)}), with empty cells omitted.
_Row = tuple[int, dict[int, tuple[str, bool]]]


def unpack(
    content: bytes,
    layout: Layout | None,
    with_rows: bool = True,
    with_extras: bool = False,
) -> Iterator[dict]:
    """Yield the file's validation result, then one record per data row if it is valid and ``with_rows`` is set.

    ``with_extras`` adds each row's non-empty cells from columns whose headers the layout does not declare.
    """
    if layout is None or not content:
        yield {"line": FILE, "verdict": "unknown_report" if layout is None else "empty"}
        return
    try:
        read_rows = _get_first_sheet_reader(zipfile.ZipFile(io.BytesIO(content)))
        headers, body = _extract_headers_and_rows(read_rows(), layout)
        columns, extra_columns = _resolve_column_indices(headers, layout)
        data_rows = _filter_non_empty_rows(columns, body)
        buffered_rows = list(islice(data_rows, HELD_ROWS if with_rows else 0))
        remaining_count = sum(1 for _ in data_rows)
    except _DAMAGE:
        yield {"line": FILE, "verdict": "undecodable"}
        return

    file_record = {
        "line": FILE,
        "header_row": [(column + 1, text) for column, text in headers.items()],
    }
    if None in columns:
        yield file_record | {
            "verdict": "missing_header",
            "missing_headers": columns.count(None),
        }
        return
    yield file_record | {
        "verdict": OK,
        "data_rows": len(buffered_rows) + remaining_count,
    }

    for row_no, row in (
        _filter_non_empty_rows(
            columns, _extract_headers_and_rows(read_rows(), layout)[1]
        )
        if remaining_count and with_rows
        else buffered_rows
    ):
        cells, numeric_flags = zip(
            *(row.get(column, (None, False)) for column in columns)
        )
        record = {
            "line": ROW,
            "row_no": row_no,
            "cells": cells,
            "numeric": numeric_flags,
        }
        if with_extras:
            record["extras"] = [
                (header, row[column][0])
                for header, column in extra_columns.items()
                if column in row
            ]
        yield record


def _extract_headers_and_rows(
    rows: Iterator[_Row], layout: Layout
) -> tuple[dict[int, str], Iterable[_Row]]:
    """Return the space-trimmed headers by column index, and the rows between the preamble and the footer."""
    headers = {}
    for row_no, cells in rows:
        if row_no >= layout.first_data_row:
            return headers, _skip_footer(
                chain([(row_no, cells)], rows), layout.footer_rows
            )
        if row_no == layout.header_row:
            headers = {
                column: text.strip(" ") for column, (text, _) in sorted(cells.items())
            }
    return headers, ()


def _skip_footer(rows: Iterable[_Row], footer_rows: int) -> Iterator[_Row]:
    """Drop the footer by buffering each row until a row at least ``footer_rows`` below it has been read."""
    buffer = deque(maxlen=footer_rows + 1)
    for row_no, cells in rows:
        buffer.append((row_no, cells))
        while buffer and buffer[0][0] <= row_no - footer_rows:
            yield buffer.popleft()


def _filter_non_empty_rows(
    columns: list[int | None], rows: Iterable[_Row]
) -> Iterator[_Row]:
    return (
        (row_no, cells)
        for row_no, cells in rows
        if not cells.keys().isdisjoint(columns)
    )


def _resolve_column_indices(
    headers: dict[int, str], layout: Layout
) -> tuple[list[int | None], dict[str, int]]:
    """Return each field's column index (``None`` if its header is missing) and the indices of undeclared headers.

    Duplicate headers resolve to the leftmost column.
    """
    if layout.header_row is None:
        return [_column_index(field.place) for field in layout.fields], {}
    index_by_header = {}
    for column, text in headers.items():
        index_by_header.setdefault(text, column)
    index_by_header.pop("", None)
    return [
        index_by_header.pop(field.place, None) for field in layout.fields
    ], index_by_header


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return _validate_int_range(index) - 1


def _validate_int_range(position: int) -> int:
    if not 0 < position < 2**31:
        raise ValueError("No sheet has such a row or column.")
    return position


def _get_first_sheet_reader(archive: zipfile.ZipFile) -> Callable[[], Iterator[_Row]]:
    """Return a function that streams the non-empty rows of the first sheet in workbook order."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (sheet_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    string_items = (
        _iter_child_elements(archive, parts["sharedStrings"], "}sst", "}si")
        if "sharedStrings" in parts
        else ()
    )
    get_shared_string = _packed(map(_extract_rich_text, string_items))

    def read_rows() -> Iterator[_Row]:
        row_no = 0
        for row in _iter_child_elements(archive, parts[sheet_id], "}sheetData", "}row"):
            previous_row_no = row_no
            row_no = _validate_int_range(int(row.get("r", row_no + 1)))
            if row_no <= previous_row_no:
                raise ValueError("The rows of a sheet must be in order.")
            if cells := dict(_iter_row_cells(row, get_shared_string)):
                yield row_no, cells

    return read_rows


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, parent_tag: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream an element's children. Each is fully parsed once the next starts, then yielded and removed from the tree."""
    parent, pending = [], []
    with archive.open(part) as document:
        for _, element in ElementTree.iterparse(document, ["start"]):
            if element.tag.endswith((parent_tag, tag)):
                yield from pending
                del parent[: len(pending)]
                parent, pending = (
                    (parent, [element]) if element.tag.endswith(tag) else (element, [])
                )
    yield from pending


def _packed(texts: Iterable[str]) -> Callable[[int], str]:
    """Return a lookup of strings by index, backed by one contiguous buffer that uses far less memory than a list."""
    buffer, offsets = bytearray(), array("q", [0])
    for text in texts:
        buffer += text.encode()
        offsets.append(len(buffer))
    return lambda index: buffer[offsets[index] : offsets[index + 1]].decode()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths a part references, keyed by relationship id and by the last segment of the type URI."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_row_cells(
    row: ElementTree.Element, get_shared_string: Callable[[int], str]
) -> Iterator[tuple[int, tuple[str, bool]]]:
    namespace = row.tag.removesuffix("row")
    column = -1
    for cell in row.findall(f"{namespace}c"):
        column = _column_index(cell.attrib["r"]) if "r" in cell.attrib else column + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            text = "".join(map(_extract_rich_text, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and text:
            text = get_shared_string(int(text))
        if text:
            yield column, (text, cell_type == "n")


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic guides."""
    return "".join(
        _extract_rich_text(child) if child.tag.endswith("}r") else child.text or ""
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )
