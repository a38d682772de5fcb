"""Read .xlsx workbooks, for which Spark has no built-in reader.

A workbook is a zip archive and is not splittable, but a sheet has at most about a million rows.
Files are therefore distributed across tasks, and each task parses its files' XML incrementally.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from feedloom.functions.times import SERIAL_DAY_LIMIT, SERIAL_DATE_EPOCH
from feedloom.sources.uploads import NumberedRows, decode_uploads

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)
_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ESCAPED_UTF16 = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")
# Built-in date format IDs, and a pattern for date tokens outside a custom format's literals.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_DATE_FORMAT_CODE = re.compile(
    r'(?:"[^"]*"|\[[^]]*]|\\.|[^"\[\\])*?[dy]', re.IGNORECASE
)
# Epoch of the 1904 date system, used by workbooks created on older Macs.
_EPOCH_1904 = datetime(1904, 1, 1)


def read_workbooks(files_df: DataFrame, sheet: int = 1) -> DataFrame:
    """Read one sheet of each file from `list_uploads`, preserving the original row numbers.

    `sheet` is a 1-based index, and a file with fewer sheets is treated as corrupt. Empty cells are
    null and numbers are written without scientific notation. Date-formatted numbers become
    `dd/MM/yyyy HH:mm:ss`, matching the other timestamps in the exports.
    """
    return decode_uploads(
        files_df, partial(_iter_workbook_rows, sheet), _CORRUPT_FILE_ERRORS
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the `tag` elements of a workbook part, clearing each after use to save memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _find_children(element: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    """Find `tag` children in the element's namespace. A wildcard search is several times slower."""
    return element.findall(element.tag[: element.tag.find("}") + 1] + tag)


def _unescape(escapes: re.Match) -> str:
    return bytes.fromhex(re.sub("[_x]", "", escapes[0])).decode("utf-16-be", "replace")


def _parse_rich_text(element: ElementTree.Element) -> str:
    runs = [element, *_find_children(element, "r")]
    text = "".join(
        [node.text or "" for run in runs for node in _find_children(run, "t")]
    )
    return _ESCAPED_UTF16.sub(_unescape, text)


def _read_date_styles(archive: zipfile.ZipFile) -> set[str]:
    """Return the indexes of the cell styles that use a date format."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    styles = ElementTree.fromstring(archive.read("xl/styles.xml"))
    date_format_ids = _DATE_FORMAT_IDS | {
        custom_format.get("numFmtId")
        for custom_format in styles.findall("{*}numFmts/{*}numFmt")
        if _DATE_FORMAT_CODE.match(custom_format.get("formatCode", ""))
    }
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _parse_cell_text(
    cell: ElementTree.Element,
    shared_strings: list[str],
    date_styles: set[str],
    epoch: datetime,
) -> str | None:
    if inline_strings := _find_children(cell, "is"):
        return _parse_rich_text(inline_strings[0])
    value_nodes = _find_children(cell, "v")
    if not (value_nodes and value_nodes[0].text):
        return None
    value = value_nodes[0].text
    cell_type = cell.get("t", "n")
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    if (
        cell_type == "n"
        and cell.get("s") in date_styles
        and 0 <= float(value) <= SERIAL_DAY_LIMIT
    ):
        timestamp = epoch + timedelta(days=float(value), seconds=0.5)
        return f"{timestamp:%d/%m/%Y %H:%M:%S}"
    if cell_type == "n" and "e" in value.lower():
        return f"{Decimal(repr(float(value))).normalize():f}"
    return value


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, e.g. 1 for 'A7' and 28 for 'AB7'."""
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"{address} lies outside any sheet")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**i
        for i, letter in enumerate(reversed(letters))
    )


def _iter_workbook_rows(sheet: int, content: bytes) -> NumberedRows:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part_paths = {
            relation.get("Id"): posixpath.join("xl", relation.get("Target", "")).lstrip(
                "/"
            )
            for relation in _iter_elements(
                archive, "xl/_rels/workbook.xml.rels", "Relationship"
            )
        }
        sheet_rel_ids = [
            node.get(_RELATION_ID)
            for node in _iter_elements(archive, "xl/workbook.xml", "sheet")
        ]
        settings = _iter_elements(archive, "xl/workbook.xml", "workbookPr")
        uses_1904_epoch = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        epoch = _EPOCH_1904 if uses_1904_epoch else SERIAL_DATE_EPOCH
        shared_strings = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared_strings = [
                _parse_rich_text(item)
                for item in _iter_elements(archive, "xl/sharedStrings.xml", "si")
            ]
        date_styles = _read_date_styles(archive)
        row_no = 0
        for row in _iter_elements(archive, part_paths[sheet_rel_ids[sheet - 1]], "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"row {row_no} lies outside any sheet")
            cells: list[str | None] = []
            for cell in _find_children(row, "c"):
                if address := cell.get("r"):
                    cells += [None] * (_column_number(address) - 1 - len(cells))
                cells.append(_parse_cell_text(cell, shared_strings, date_styles, epoch))
            yield row_no, cells
