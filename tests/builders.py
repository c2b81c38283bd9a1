"""Builders for small raw test tables and files. All names, license plates and comments are synthetic."""

import csv
import io
import os
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from doorstep.layers.silver import silver_returns, silver_trips
from doorstep.sheets import RETURNS, TRIPS, Sheet

RUN_TS = datetime(2026, 3, 2, 6, 30)

_ROW_FIELDS = [("row_id", pa.int64()), ("source_file", pa.string())]
_MESSAGE_FIELDS = [
    ("update_id", pa.int64()),
    ("changed_at", pa.timestamp("us")),
    ("received_at", pa.timestamp("us")),
]
_FILE_FIELDS = [
    ("file_id", pa.int64()),
    ("file_name", pa.string()),
    ("arrived_at", pa.timestamp("us")),
]


def _table(rows: Sequence[dict], metadata_fields: list, sheet: Sheet) -> pa.Table:
    """Build a table with raw column names from rows keyed by silver column names."""
    raw_names = {
        **{name: name for name, _ in metadata_fields},
        **{column.clean: column.raw for column in sheet.columns},
    }
    schema = pa.schema(
        metadata_fields + [(name, pa.string()) for name in sheet.raw_names]
    )
    return pa.Table.from_pylist(
        [{raw_names[name]: value for name, value in row.items()} for row in rows],
        schema,
    )


def make_sheet_table(rows: Sequence[dict], sheet: Sheet) -> pa.Table:
    return _table(
        [
            {"row_id": n, "source_file": "day.xlsx", **row}
            for n, row in enumerate(rows, 1)
        ],
        _ROW_FIELDS,
        sheet,
    )


def make_update_table(rows: Sequence[dict]) -> pa.Table:
    return _table(
        [{"received_at": row["changed_at"], **row} for row in rows],
        _MESSAGE_FIELDS,
        TRIPS,
    )


def make_file_table(contents: Sequence[bytes], first_id: int = 1) -> pa.Table:
    rows = [
        {
            "file_id": n,
            "file_name": f"{n}.xlsx",
            "arrived_at": RUN_TS + timedelta(n),
            "content": content,
        }
        for n, content in enumerate(contents, first_id)
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [*_FILE_FIELDS, ("sheet_name", pa.string()), ("content", pa.binary())]
        ),
    )


def make_point_table(points: Sequence[tuple]) -> pa.Table:
    """Build an address point table from (locality, address, x, y) tuples, assigning sequential IDs."""
    types = {
        "point_id": "int64",
        "locality": "string",
        "address": "string",
        "x_m": "int32",
        "y_m": "int32",
    }
    rows = [dict(zip(types, (n, *point))) for n, point in enumerate(points)]
    return pa.Table.from_pylist(rows, pa.schema(types))


def arrow_to_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping timestamps as TIMESTAMP_NTZ to match Parquet reads."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_raw_df(
    spark: SparkSession, rows: Sequence[dict], sheet: Sheet = TRIPS
) -> DataFrame:
    return arrow_to_df(spark, make_sheet_table(rows, sheet))


def make_trips_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return silver_trips(make_raw_df(spark, rows))


def make_returns_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return silver_returns(make_raw_df(spark, rows, RETURNS))


def make_updates_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return silver_trips(arrow_to_df(spark, make_update_table(rows)))


def make_message(update_id: int, clock: str, **fields) -> dict:
    """Build a trip update message at the given time of day on a fixed test date."""
    return {"update_id": update_id, "changed_at": at(clock), **fields}


def at(clock: str) -> datetime:
    return datetime.fromisoformat(f"2026-02-02 {clock}")


def write_landing_file(table: pa.Table, landing_dir: Path) -> str:
    """Write a landing file, backdating its mtime to 30 days before the previous one to simulate a restored file."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(table, landing_dir / f"part-{file_index}.parquet")
    mtime = (datetime.now() - timedelta(days=30 * file_index)).timestamp()
    os.utime(landing_dir / f"part-{file_index}.parquet", (mtime, mtime))
    return str(landing_dir)


def write_data_folder(
    data_dir: Path, trips=(), returns=(), updates=(), points=()
) -> str:
    tables = {
        "trip_sheet": make_sheet_table(trips, TRIPS),
        "return_sheet": make_sheet_table(returns, RETURNS),
        "trip_updates": make_update_table(updates),
        "workbook_files": make_file_table([]),
        "csv_extracts": make_file_table([]),
        "address_points": make_point_table(points),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_dirty_data_folder(data_dir: Path, seed: int = 0) -> str:
    """Write a deliberately dirty dataset with many nulls and ties, and each key skewed toward one hot value."""
    rng = random.Random(seed)

    def skewed_choice(*values):
        """Pick a random value: the first over a third of the time, and null about one time in twelve."""
        draw = rng.random()
        return None if draw < 0.08 else values[0] if draw < 0.42 else rng.choice(values)

    def random_key(prefix, cardinality):
        return skewed_choice(*(f"{prefix}{n}" for n in range(cardinality)), "", " ")

    def random_timestamp():
        # Covers the DST gap in Santiago, from 00:00 to 01:00 on 7 September 2025.
        start = rng.choice(
            [datetime(2025, 8, 30)] * 2
            + [datetime(2025, 12, 26), datetime(2026, 1, 14)]
        )
        return start + timedelta(
            days=rng.randrange(12),
            minutes=rng.choice([0, 30, 480, 540, 600, 601, 840, 1439]),
        )

    def random_date_string():
        text = random_timestamp().isoformat(" ")
        variants = [
            text[:10],
            text[:16],
            f"\t{text}\xa0",
            text.replace(" ", "T") + ".25",
        ]
        return skewed_choice(
            text,
            text,
            text,
            rng.choice([*variants, "46012", "2025-02-30", "9999-12-31"]),
        )

    def random_merchant():
        return skewed_choice(
            "Zeta Store",
            " zeta STORE",
            "Zeta Stor",
            "Zéta  Store",
            "d'VELA-2b",
            "Ñu & Hijas",
            "Nu",
            "X",
            " ",
        )

    def random_trip():
        return {
            "suborder_id": random_key("s", 200),
            "document_id": skewed_choice(
                "000123456789", "0012", '1,"2"\r\n3 ', "\\", "#7\r", ""
            ),
            "status": skewed_choice(
                "Terminado",
                "Pendiente",
                " PENDIENTE\n",
                "terminado\u2003",
                "Planificado",
                "en reparto",
                " ",
            ),
            "vehicle": skewed_choice(
                "AB12CD", "ab12cd ", "EF34GH", "IJ56KL", "MN78OP", " "
            ),
            "company": random_key("Fletes ", 1),
            "route_id": random_key("r", 40),
            "route_position": skewed_choice(
                "1",
                "2",
                "3",
                "07",
                "7",
                "0",
                "32768",
                "40000",
                "999999999",
                "s/n",
                "3.0",
                "-1",
                "4\n",
            ),
            "hub": random_key("CT ", 2),
            "address": skewed_choice(
                "Calle Ñandú 1",
                " CALLE  NANDU 1",
                "Calle N\u0303andu\u0301\xa01",
                "Pasaje 2",
                "Camino 3",
                " ",
            ),
            "locality": skewed_choice(
                "Olarrúa", "olarrua", *(f"Villa {n}" for n in range(45)), ""
            ),
            "region": skewed_choice(
                "Región Sur",
                " Región Sur\t",
                "Region  Sur",
                "REGIÓN SUR",
                "Regio\u0301n Sur",
                "Norte",
                "\xa0",
            ),
            "volume_m3": skewed_choice(
                "0.0625",
                '"0.5"',
                '" 1.25 "',
                ".25",
                "5.",
                "2.5e-1",
                "0",
                "-0.5",
                "nan",
                "0,5",
                "1d",
                "1e999",
            ),
            "start_time": skewed_choice(
                "08:00:00", "09:00:00", "14:00:00", "8:00:00", "24:00:00"
            ),
            "end_time": skewed_choice("10:00:00", "14:00:00", "09:00:00", "14:00"),
            "route_started_at": random_date_string(),
            "promised_at": random_date_string(),
            "delivered_at": random_date_string(),
            "estimated_at": random_date_string(),
            "failure_comment": skewed_choice(
                "nadie abre", "quedó en la rampa", "📦", " "
            ),
            "failure_reason": skewed_choice(
                "Acceso cerrado",
                " ACCESO CERRADO",
                "Jornada agotada",
                "Embalaje abierto",
                "otro",
                " ",
            ),
            "package_id": random_key("p", 200),
            "container_id": random_key("c", 500),
            "merchant": random_merchant(),
            "parent_order_id": random_key("o", 500),
            "is_active": skewed_choice("True", "False", "true", "1", " True"),
        }

    def random_return():
        return {
            "receipt_id": random_key("n", 3),
            "seller": skewed_choice(
                random_merchant(),
                "Zeta Str",
                "Zta Sore",
                "zeta",
                "D'Vela-2",
                "Y",
                "Otra Tienda",
            ),
            "label_id": random_key("p", 220),
            "reception_status": skewed_choice("recibido conforme", "RECIBIDO CONFORME"),
            "reason": skewed_choice(
                "caja dañada", "CAJA DAÑADA ", "desiste", "o'clock", "a", "b", "c", " "
            ),
            "vehicle": skewed_choice("ab12cd", " EF34GH", "ZZ99ZZ", " "),
            "trip_at": random_date_string(),
            "returned_at": random_date_string(),
        }

    def add_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
        )

    def random_update(update_id):
        changed_at = datetime(2025, 9, 6, 20) + timedelta(
            minutes=15 * rng.randrange(60)
        )
        return {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": random_timestamp(),
            **random_trip(),
        }

    def random_point():
        locality = skewed_choice("OLARRUA ", *(f"villa  {n}" for n in range(45)), "")
        x, y = (
            skewed_choice(rng.randrange(9000), 0, 2**31 - 1, -(2**31)) for _ in range(2)
        )
        return (
            locality,
            skewed_choice("calle nandu 1", "PASAJE 2", "Camino 3", " "),
            x,
            y,
        )

    return write_data_folder(
        data_dir,
        add_duplicates([random_trip() for _ in range(900)]),
        add_duplicates([random_return() for _ in range(150)]),
        add_duplicates([random_update(n) for n in range(600)]),
        [random_point() for _ in range(400)],
    )


class RawCell(str):
    """The attributes and content of a workbook cell, as XML: ``t="b"><v>1</v>``."""


def make_header_row(sheet: Sheet) -> list[str]:
    return [header.removesuffix(".1") for header in sheet.headers]


def make_sheet_grid(sheet: Sheet, rows: Sequence[dict] = ()) -> list[list]:
    """Build a sheet's header and data rows from dicts keyed by silver column names."""
    return [
        make_header_row(sheet),
        *([row.get(column.clean) for column in sheet.columns] for row in rows),
    ]


def workbook(trips: Sequence[dict] = (), returns: Sequence[dict] = ()) -> bytes:
    return xlsx(
        {
            TRIPS.name: make_sheet_grid(TRIPS, trips),
            RETURNS.name: make_sheet_grid(RETURNS, returns),
        }
    )


# Number formats by cell style index. Each is a built-in format ID or a custom format code.
CELL_FORMATS = (
    0,
    14,
    22,
    "dd/mm/yyyy\\ hh:mm:ss",
    "0.0000",
    "0.0 &quot;m3 diarios&quot;;[Red]0.0",
    21,
)


def xlsx(sheets: Mapping[str, Sequence[Sequence]], properties: str = "") -> bytes:
    """Build an XLSX workbook that stores text as shared strings. Empty rows and ``None`` cells are omitted."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = {}

    def render_cell(row, column, value):
        address = (
            (chr(64 + column // 26) if column >= 26 else "")
            + chr(65 + column % 26)
            + str(row)
        )
        content = (
            value
            if isinstance(value, RawCell)
            else f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
        )
        return f'<c r="{address}" {content}</c>'

    def render_row(number, values):
        cells = "".join(
            render_cell(number, column, value)
            for column, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{number}">{cells}</row>' if cells else ""

    parts = {
        f"worksheets/{n}.xml": f"<worksheet {main_ns}><sheetData>{''.join(render_row(*r) for r in enumerate(grid, 1))}"
        "</sheetData></worksheet>"
        for n, grid in enumerate(sheets.values())
    }
    strings_xml = "".join(
        f"<si><t>{escape(text, {chr(13): '_x000D_'})}</t></si>"
        for text in shared_strings
    )
    parts["sharedStrings.xml"] = f"<sst {main_ns}>{strings_xml}</sst>"
    custom_format_ids = {
        code: 164 + n for n, code in enumerate(CELL_FORMATS) if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode="{code}"/>'
        for code, n in custom_format_ids.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{custom_format_ids.get(code, code)}"/>' for code in CELL_FORMATS
    )
    parts["styles.xml"] = (
        f"<styleSheet {main_ns}><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>"
    )

    rels_xml = "".join(
        f'<Relationship Id="r{n}" Type="{rels_ns}/{"worksheet" if "/" in part else part[:-4]}" Target="{part}"/>'
        for n, part in enumerate(parts)
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    parts["workbook.xml"] = (
        f'<workbook {main_ns} xmlns:r="{rels_ns}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, text in parts.items():
            archive.writestr(f"xl/{part}", text)
    return buffer.getvalue()


def make_csv_bytes(
    grid: Sequence[Sequence], line_terminator: str = "\n", encoding: str = "utf-8"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(grid)
    return buffer.getvalue().encode(encoding)


def write_files(output_dir: Path, files: Mapping[str, bytes]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)
