"""Read a folder of XLSX workbooks into DataFrames with cell values as strings.

``decode_workbooks`` opens each file once and returns a single DataFrame with one validation result per file plus
its sheet rows, from row 2 to the last non-empty row. ``workbook_checks`` selects the validation results and
``layers.bronze`` selects the data rows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from doorstep.sheets import SHEETS, Sheet
from doorstep.sources.files import decode_files, scan_files
from doorstep.sources.headers import (
    CHECK_FIELDS,
    EXTRA_CELLS,
    MISSING_COLUMNS,
    MISSING_SHEET,
    OK,
    UNREADABLE,
    Layout,
    cells_field,
    check_columns,
)
from doorstep.sources.xlsx import Workbook

WORKBOOK_PATTERN = "*.[xX][lL][sS][xX]"


def scan_workbooks(
    spark: SparkSession, source: str, sheets: Sequence[Sheet] = SHEETS
) -> DataFrame:
    """Decode the workbooks in a folder or in a Parquet file archive."""
    return decode_workbooks(scan_files(spark, source, WORKBOOK_PATTERN), sheets)


def decode_workbooks(
    files_df: DataFrame, sheets: Sequence[Sheet] = SHEETS
) -> DataFrame:
    """Validate every workbook and read ``sheets`` from the valid ones. Corrupt files do not fail the job."""
    position_fields = [
        StructField("sheet", StringType()),
        StructField("sheet_row", IntegerType()),
    ]
    schema = StructType(
        [*CHECK_FIELDS, *position_fields, *map(cells_field, sheets), EXTRA_CELLS]
    )
    return decode_files(
        files_df,
        partial(_decode_workbook, wanted={sheet.name for sheet in sheets}),
        schema,
    )


def workbook_checks(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its validation status, rejection reason, and missing and unexpected headers."""
    return decoded_df.filter(col("verdict").isNotNull()).select(*check_columns())


def _decode_workbook(content: bytes, wanted: set[str]) -> Iterator[dict]:
    """Yield a workbook's validation result and, if it is valid, the rows of the ``wanted`` sheets.

    Both sheets are fully parsed first, so that a workbook is never partially loaded. Codecs and parsers each
    raise their own exceptions on corrupt input, so any exception marks the file as unreadable. Only
    ``MemoryError`` is re-raised, because it does not indicate corruption.
    """
    try:
        workbook = Workbook(content)
        rows_by_sheet = {
            sheet: dict(workbook.rows(sheet.name))
            for sheet in SHEETS
            if sheet.name in workbook.sheets
        }
    except MemoryError:
        raise
    except Exception as exc:
        yield {"verdict": UNREADABLE, "cause": repr(exc)}
        return
    if missing_sheets := [sheet.name for sheet in SHEETS if sheet not in rows_by_sheet]:
        yield {"verdict": MISSING_SHEET, "cause": f"lacks {', '.join(missing_sheets)}"}
        return

    layouts = {
        sheet: Layout(sheet, rows.get(1, [])) for sheet, rows in rows_by_sheet.items()
    }
    missing_headers = [
        f"{sheet.name}:{name}"
        for sheet, layout in layouts.items()
        for name in layout.missing
    ]
    extra_headers = [
        f"{sheet.name}:{name}"
        for sheet, layout in layouts.items()
        for name in layout.extra
    ]
    if missing_headers:
        cause = f"lacks {', '.join(missing_headers)}"
        yield {
            "verdict": MISSING_COLUMNS,
            "cause": cause,
            "missing_headers": missing_headers,
            "extra_headers": extra_headers,
        }
        return

    yield {"verdict": OK, "extra_headers": extra_headers}
    for sheet, rows in rows_by_sheet.items():
        if sheet.name in wanted:
            layout = layouts[sheet]
            for row_number in range(2, max(rows) + 1):
                yield {
                    "sheet": sheet.name,
                    "sheet_row": row_number,
                    **layout.read(rows.pop(row_number, [])),
                }
