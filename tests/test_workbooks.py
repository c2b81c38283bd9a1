"""Test workbook parsing. Some test files are intentionally corrupted."""

import html
import io
import re
import zipfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from doorstep.layers.silver import silver_trips
from doorstep.plans.queries import ingest_bronze
from doorstep.session import configured
from doorstep.sheets import MISSING_VALUES, RETURNS, TRIPS
from doorstep.sources.workbooks import decode_workbooks, scan_workbooks, workbook_checks
from doorstep.sources.xlsx import Workbook
from doorstep.streaming.queries import stream_workbook_ingest
from tests.builders import (
    RawCell,
    make_file_table,
    make_header_row,
    make_sheet_grid,
    workbook,
    write_files,
    xlsx,
)
from tests.compare import rows


def decode(spark, *contents):
    return decode_workbooks(spark.createDataFrame(make_file_table(contents)))


def make_trips_workbook(grid) -> bytes:
    return xlsx({TRIPS.name: grid, RETURNS.name: make_sheet_grid(RETURNS)})


def modify_workbook_part(
    content: bytes, part: str, transform, compression: int = zipfile.ZIP_STORED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w", compression
    ) as target:
        for name in source.namelist():
            target.writestr(
                name,
                transform(source.read(name)) if name == part else source.read(name),
            )
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (" 007\r\n<&> ", " 007\r\n<&> "),
        (RawCell('t="inlineStr"><is><t> a </t></is>'), " a "),
        (
            RawCell(
                't="inlineStr"><is><r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></is>'
            ),
            "bold",
        ),
        (RawCell('t="str"><f>A1</f><v>text</v>'), "text"),
        (RawCell('t="b"><v>1</v>'), "True"),
        (RawCell('t="b"><v>0</v>'), "False"),
        (RawCell('t="e"><v>#DIV/0!</v>'), None),
        (RawCell('s="1">'), None),
        (RawCell("><v>520020000001</v>"), "520020000001"),
        (RawCell("><v>3.0</v>"), "3"),
        (RawCell("><v>-0.0</v>"), "0"),
        (RawCell("><v>1E+21</v>"), "1000000000000000000000"),
        (RawCell("><v>1.0000000000000001E-5</v>"), "0.00001"),
        (RawCell('s="1"><v>46083</v>'), "2026-03-02 00:00:00"),
        (RawCell('s="2"><v>46083.3403240741</v>'), "2026-03-02 08:10:04"),
        (RawCell('s="3"><v>46083.9999999</v>'), "2026-03-03 00:00:00"),
        (RawCell('s="1"><v>1E+30</v>'), None),
        (RawCell('s="4"><v>46083</v>'), "46083"),
        (RawCell('s="5"><v>0.5</v>'), "0.5"),
        (RawCell('s="6"><v>0.375</v>'), "09:00:00"),
        (RawCell('s="2"><v>0.375</v>'), "09:00:00"),
        (RawCell('s="6"><v>46083.375</v>'), "2026-03-02 09:00:00"),
        (RawCell('t="d"><v>2026-03-02T08:10:04Z</v>'), "2026-03-02 08:10:04"),
    ],
)
def test_cells_are_parsed_as_strings(cell, text):
    assert list(Workbook(xlsx({"S": [[cell, "end"]]})).rows("S")) == [
        (1, [text, "end"])
    ]


def test_supports_1904_date_system():
    content = xlsx({"S": [[RawCell('s="1"><v>1</v>')]]}, '<workbookPr date1904="1"/>')
    assert list(Workbook(content).rows("S")) == [(1, ["1904-01-02 00:00:00"])]


def test_reads_all_rows_of_multi_chunk_sheet():
    grid = [[f"cell {row} {column}" for column in range(30)] for row in range(2000)]
    assert list(Workbook(xlsx({"S": grid})).rows("S")) == list(enumerate(grid, 1))


def test_corrupt_lzma_workbook_is_flagged_unreadable(spark):
    compressed = modify_workbook_part(
        workbook([{"suborder_id": "s1"}]), "", None, zipfile.ZIP_LZMA
    )
    checks = rows(
        workbook_checks(
            decode(spark, compressed, compressed[:60] + b"\xff" * 30 + compressed[90:])
        ),
        "verdict",
        "cause",
    )
    assert [verdict for verdict, _ in checks] == [
        "ok",
        "unreadable",
    ] and "LZMAError" in checks[1][1]


def test_assigning_file_ids_does_not_shuffle_content(spark, tmp_path, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scan_workbooks(
            spark, write_files(tmp_path / "in", {"a.xlsx": workbook()})
        ).explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "content" in columns for columns in exchange_inputs
    )


def parse_reference_sheets(content: bytes) -> dict[str, dict[int, dict[str, str]]]:
    """Parse cell text by sheet, row number and column letters using regexes. Only supports the sample files."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    def parse_cell(attributes, xml):
        value = html.unescape(re.sub(r"<[^>]*>", "", xml))
        if 't="s"' in attributes:
            return parse_cell("inlineStr", shared_strings[int(value)])
        if "inlineStr" in attributes:
            return value
        if 't="b"' in attributes:
            return str(value == "1")
        if re.search(r's="[123]"', attributes):
            return str(
                (pd.Timestamp("1899-12-30") + pd.Timedelta(days=float(value))).round(
                    "s"
                )
            )
        return np.format_float_positional(float(value), trim="-")

    sheets = {}
    for n, name in enumerate(
        re.findall(r'<sheet name="([^"]*)"', parts["xl/workbook.xml"]), 1
    ):
        cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>',
            parts[f"xl/worksheets/sheet{n}.xml"],
            re.DOTALL,
        )
        for column, row_number, attributes, xml in cells:
            sheets.setdefault(name, {}).setdefault(int(row_number), {})[column] = (
                parse_cell(attributes, xml)
            )
    return sheets


def extract_reference_rows(grid: dict[int, dict[str, str]], sheet) -> list[tuple]:
    unmatched_headers = dict(grid[1])
    columns = []
    for header in make_header_row(sheet):
        columns.append(
            [column for column, text in unmatched_headers.items() if text == header][0]
        )
        del unmatched_headers[columns[-1]]
    cells = {
        n: [grid.get(n, {}).get(column) for column in columns]
        for n in range(2, max(grid) + 1)
    }
    return [
        (n, *(None if text in MISSING_VALUES else text for text in row))
        for n, row in cells.items()
    ]
