"""Parse the cell values of an XLSX file as strings, since Spark has no built-in XLSX reader."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

MAX_SHEET_ROWS = 2**20
_CHUNK_BYTES = 2**16

# Built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATETIME_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_DECORATION = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class Workbook:
    """Reader for an in-memory XLSX file."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = [
            rel.attrib for rel in self._parse("xl/_rels/workbook.xml.rels")
        ]
        parts_by_id = {
            rel["Id"]: posixpath.normpath(posixpath.join("/xl", rel["Target"]))[1:]
            for rel in relationships
        }
        parts_by_type = {
            posixpath.basename(rel["Type"]): parts_by_id[rel["Id"]]
            for rel in relationships
        }

        workbook_xml = self._parse("xl/workbook.xml")
        self._namespace = workbook_xml.tag.removesuffix("workbook")
        self.sheets = {
            sheet.attrib["name"]: parts_by_id[value]
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            tag.get("date1904") in ("1", "true")
            for tag in workbook_xml.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._moment_styles = (
            self._styles_of_moments(parts_by_type["styles"])
            if "styles" in parts_by_type
            else set()
        )
        shared_strings = (
            self._stream(parts_by_type["sharedStrings"], "{*}sst")
            if "sharedStrings" in parts_by_type
            else ()
        )
        self._strings = [self._rich_text(item) for item in shared_strings]

    def rows(self, sheet_name: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cell values of each non-empty row."""
        row_number, column_indexes = 0, {}
        for row in self._stream(self.sheets[sheet_name], "*/{*}sheetData"):
            prev_row_number = row_number
            row_number = int(row.get("r", row_number + 1))
            if not prev_row_number < row_number <= MAX_SHEET_ROWS:
                raise ValueError(f"row {row_number} follows row {prev_row_number}")
            cells = []
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_indexes:
                    column_indexes[letters] = _parse_column_index(letters)
                if column_indexes[letters] > len(cells):
                    cells += [None] * (column_indexes[letters] - len(cells))
                cells.append(self._text(cell))
            if any(cells):
                yield row_number, cells

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self._namespace + "is")))
        value = cell.findtext(self._namespace + "v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return self._moment(
                (datetime.fromisoformat(value).replace(tzinfo=None) - self._epoch)
                / timedelta(1)
            )
        if cell_type != "n":
            return value
        if cell.get("s", "0") not in self._moment_styles:
            return _format_plain_decimal(value)
        timestamp = self._moment(float(value))
        return timestamp[11:] if 0 <= float(value) < 1 else timestamp

    def _moment(self, serial_date: float) -> str | None:
        try:
            return (
                self._epoch + timedelta(seconds=round(serial_date * 86400))
            ).isoformat(" ")
        except OverflowError:
            return None

    def _rich_text(self, item: ElementTree.Element) -> str:
        runs = [item, *item.findall(self._namespace + "r")]
        text = "".join([run.findtext(self._namespace + "t", "") for run in runs])
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _styles_of_moments(self, part: str) -> set[str]:
        """Return the indexes of the cell styles that format a number as a date or time."""
        styles = self._parse(part)
        is_datetime_format = dict.fromkeys(_BUILTIN_DATETIME_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_tokens = _FORMAT_DECORATION.sub(
                "", custom_format.attrib["formatCode"].lower()
            )
            is_datetime_format[int(custom_format.attrib["numFmtId"])] = not set(
                format_tokens
            ).isdisjoint("ymdhs")
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_datetime_format.get(format_id)
        }

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Parse ``part`` in chunks and yield the children of ``parent_path``, releasing them once consumed."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")


def _parse_column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: 0 for "A", 26 for "AA".

    Return -1 for a cell without a reference, which implicitly follows the previous cell.
    """
    if len(letters) > 3:
        raise ValueError(f"no column is called {letters}")
    return (
        sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _format_plain_decimal(value: str) -> str:
    """Return the shortest decimal form without scientific notation. Whole numbers have no decimal point."""
    if value.lstrip("-").isdigit():
        return str(int(value))
    return format(Decimal(repr(float(value) + 0.0)), "f").removesuffix(".0")
