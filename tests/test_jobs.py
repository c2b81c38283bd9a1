"""End-to-end tests for the batch jobs that turn workbooks into tables and exports."""

import codecs
import csv
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from doorstep import cli
from doorstep.layers.quality import DataQualityError
from doorstep.operators.columns import MissingColumnsError
from doorstep.plans import refresh
from doorstep.plans.dispatch import validate_dispatch
from doorstep.scratch import materialize, get_scratch_root
from doorstep.sheets import RETURNS, TRIPS
from doorstep.sinks.csv_export import export_csv, read_export
from doorstep.sinks.warehouse import Warehouse
from tests.builders import (
    RUN_TS,
    make_csv_bytes,
    arrow_to_df,
    write_landing_file,
    make_message,
    make_raw_df,
    make_returns_df,
    make_sheet_grid,
    make_sheet_table,
    make_trips_df,
    make_update_table,
    workbook,
    write_files,
)
from tests.compare import assert_same_rows, rows
from tests.costs import measured

TRIP = {
    "vehicle": "AB12CD",
    "route_id": "r1",
    "status": "terminado",
    "promised_at": "2026-03-02",
    "volume_m3": "0.5",
}
FILES = {
    "a.xlsx": workbook(
        [
            {
                **TRIP,
                "suborder_id": "s1",
                "merchant": "zeta",
                "delivered_at": "2026-03-02 10:00",
            }
        ]
        * 2,
        [{"label_id": "e1", "reason": "rota", "trip_at": "02/03/2026"}],
    ),
    "b.xlsx": b"a made-up file that is no workbook",
    "c.xlsx": workbook(
        [
            {
                **TRIP,
                "suborder_id": "s2",
                "merchant": "alfa",
                "promised_at": "2026-03-04",
                "volume_m3": "0,5",
            }
        ],
        [{"label_id": "e1", "reason": "ROTA ", "trip_at": "02/03/2026"}],
    ),
}


def read_exported_records(export_dir: Path) -> list[dict]:
    records = []
    for part_file in export_dir.rglob("*.csv"):
        assert part_file.read_bytes().startswith(codecs.BOM_UTF8)
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Refresh a warehouse successfully after an earlier run on different files failed at the export step."""
    base_dir = tmp_path_factory.mktemp("refresh")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    export_dir = base_dir / "exports"
    previous_source = write_files(
        base_dir / "earlier", {"x.xlsx": workbook([TRIP] * 9)}
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "export_csv", lambda *_: 1 / 0)
        refresh.refresh_layers(
            spark,
            previous_source,
            warehouse.root,
            str(export_dir),
            datetime(2020, 1, 1),
        )
    row_counts = refresh.refresh_layers(
        spark,
        write_files(base_dir / "in", FILES),
        warehouse.root,
        str(export_dir),
        RUN_TS,
    )
    return SimpleNamespace(store=warehouse, exports=export_dir, census=rows(row_counts))


def test_rejected_workbooks_are_quarantined_with_cause(loaded):
    rejected_df = loaded.store.quarantine.scan_table("rejected_workbooks")
    [(file_name, verdict, cause)] = rows(rejected_df, "file_name", "verdict", "cause")
    assert (file_name, verdict) == ("b.xlsx", "unreadable") and "zip" in cause


def test_load_order_is_file_then_sheet_row(loaded):
    assert rows(loaded.store.scan_table("gold_vehicle_kpis"), "merchants") == [
        ("Zeta, Alfa",)
    ]


def test_quality_reports_are_stored(loaded):
    reports = loaded.store.quality
    assert ("silver_trips", "delivered_at", 1) in rows(reports.scan_table("null_dates"))
    assert rows(reports.scan_table("status_distribution")) == [("Terminado", 3)]
    assert rows(reports.scan_table("merchant_distribution")) == [
        ("Alfa", 1),
        ("Zeta", 2),
    ]
    assert ("on_time_pct", 66.67) in rows(reports.scan_table("headline_kpis"))


@pytest.mark.parametrize("copies", [0, 2])
def test_quality_reports_count_nulls_empty_strings_and_duplicates(
    spark, tmp_path, copies
):
    records = [
        TRIP | {"merchant": "alfa"},
        TRIP,
        {"merchant": "alfa"},
        {"status": "", "merchant": " "},
        {},
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    trips = make_raw_df(spark, [row | {"row_id": 1} for row in records] * copies)
    refresh.replace_silver(
        warehouse,
        trips,
        make_raw_df(spark, [{"trip_at": "2026-03-02"}] * copies, RETURNS),
        RUN_TS,
    )

    def read_report(name, *columns):
        return dict(rows(warehouse.quality.scan_table(name), *columns))

    null_counts = dict(
        route_started_at=5,
        promised_at=3,
        delivered_at=5,
        estimated_at=5,
        trip_at=0,
        returned_at=1,
    )
    assert read_report("null_dates", "column_name", "nulls") == {
        name: n * copies for name, n in null_counts.items()
    }
    assert read_report("status_distribution") == (
        {"": 2, "Terminado": 4} if copies else {}
    )
    assert read_report("merchant_distribution") == (
        {"": 2, "Alfa": 4} if copies else {}
    )


def test_quality_reports_share_single_trips_scan(spark, tmp_path):
    trips = materialize(make_raw_df(spark, [TRIP | {"merchant": "alfa"}] * 5000))
    with measured(spark) as metrics:
        refresh.replace_silver(
            Warehouse(spark, str(tmp_path)),
            trips,
            make_raw_df(spark, [], RETURNS),
            RUN_TS,
        )
    assert metrics.rows_read == pytest.approx(2 * 5000, abs=100)


def test_strict_mode_fails_before_overwriting_silver(spark, loaded):
    with pytest.raises(DataQualityError, match="'0,5' in row .* of c.xlsx"):
        refresh.refine_silver(
            spark, loaded.store.root, datetime(2030, 1, 1), strict=True
        )
    assert (
        rows(loaded.store.scan_table("silver_returns"), "_silver_at") == [(RUN_TS,)] * 2
    )


def test_gold_scans_trips_four_times_and_returns_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    trips = make_trips_df(spark, [TRIP | {"merchant": "alfa"}] * 5000)
    returns = [{"reason": "rota"}] * 1000
    warehouse.publish_tables(
        {"silver_trips": trips, "silver_returns": make_returns_df(spark, returns)}
    )
    initial_scratch_paths = set(Path(get_scratch_root(spark)).glob("*/*"))
    with measured(spark) as metrics:
        refresh.replace_gold(warehouse, RUN_TS)
    assert metrics.rows_read == pytest.approx(4 * 5000 + 1000, abs=100)
    assert set(Path(get_scratch_root(spark)).glob("*/*")) == initial_scratch_paths


def test_replace_table_alternates_between_two_directories(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    versions = [warehouse.replace_table(spark.range(size), "t") for size in range(1, 5)]
    assert [versions[2].count(), warehouse.scan_table("t").count()] == [3, 4]
    assert len(list((tmp_path / "_tables" / "t").iterdir())) == 2


def test_date_filter_prunes_fact_table_partitions(loaded, capsys):
    filtered_df = loaded.store.scan_table("gold_trip_fact").filter(
        "date_key = DATE '2026-03-04'"
    )
    filtered_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(date_key" in capsys.readouterr().out and rows(
        filtered_df, "suborder_id"
    ) == [("s2",)]


def test_missing_columns_in_both_tables_are_reported_before_writing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    trips = make_raw_df(spark, []).drop("lpn")
    returns = make_raw_df(spark, [], RETURNS).drop("nro_oc")
    with pytest.raises(
        MissingColumnsError, match="lacks lpn; DEVOLUCIONES lacks nro_oc"
    ):
        refresh.replace_silver(warehouse, trips, returns, RUN_TS)
    assert rows(warehouse.table_census()) == []


def test_unknown_table_prefix_defaults_to_gold_layer(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_table(spark.range(0), "targets")
    assert rows(warehouse.table_census()) == [("gold", "targets", 0)]


def test_csv_export_overwrites_previous_output_and_round_trips(spark, tmp_path):
    texts = [
        " 007 ",
        'a "b", c',
        "x\ny",
        "x\r\ny",
        "x\r",
        "\\",
        '\\"',
        "#",
        "Ñ 📦",
        '"',
        "null",
        None,
    ]
    numbers = [
        0.0001,
        1e-7,
        12345678.0,
        0.1 + 0.2,
        1e300,
        5e-324,
        -0.00012345678901234567,
        0.0,
        1e16,
        2.5,
        -3.0,
        None,
    ]
    table = pa.table(
        {
            "text": texts,
            "number": numbers,
            "at": [datetime(2025, 9, 7, 0, 30, 0, 120)] * 11 + [None],
        }
    )
    df = arrow_to_df(spark, table)
    export_csv(spark, {"t": spark.range(50).repartition(7)}, str(tmp_path))
    export_csv(spark, {"t": df.repartition(3)}, str(tmp_path))

    assert rows(read_export(spark, str(tmp_path), "t", df.schema)) == rows(df)
    records = {
        record["text"]: record for record in read_exported_records(tmp_path / "t")
    }
    assert set(records) == {text or "" for text in texts}
    assert records[" 007 "] == {
        "text": " 007 ",
        "number": "0.0001",
        "at": "2025-09-07 00:30:00.000120",
    }


def test_validate_dispatch_overwrites_passed_and_held_outputs(spark, tmp_path):
    valid_trip = {**TRIP, "suborder_id": "s1", "package_id": "p1", "address": "Calle 1"}
    held_df = validate_dispatch(
        spark,
        make_trips_df(spark, [valid_trip, {**valid_trip, "address": "\xa0"}]),
        str(tmp_path),
    )
    assert rows(held_df, "row_id", "issues") == [(2, ["no_address", "listed_twice"])]
    assert rows(
        spark.read.parquet(str(tmp_path / "dispatch")), "row_id", "decision"
    ) == [(1, "passed"), (2, "held")]

    trips = make_trips_df(spark, [valid_trip])
    assert validate_dispatch(spark, trips, str(tmp_path)).isEmpty()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "dispatch")).select(trips.columns).toArrow(),
        trips.toArrow(),
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("census", "gold_trip_fact"),
        ("headlines", "66.67"),
        ("reconcile", "gold_vehicle_kpis"),
    ],
)
def test_cli_prints_warehouse_reports(loaded, capsys, command, shown):
    cli.main([command, "--warehouse", loaded.store.root])
    assert shown in capsys.readouterr().out


def test_cli_merges_updates_with_stored_silver_trips(loaded, tmp_path, capsys):
    source = write_landing_file(
        make_update_table(
            [make_message(1, "08:00", suborder_id="s2", merchant="omega")]
        ),
        tmp_path / "updates",
    )
    path_args = [
        "--source",
        source,
        "--warehouse",
        loaded.store.root,
        "--output-dir",
        str(tmp_path / "current"),
    ]
    cli.main(["merge-updates", "--batch-id", "1", *path_args])
    stdout = capsys.readouterr().out
    assert "Omega" in stdout and "Zeta" in stdout and "Alfa" not in stdout


def test_cli_saves_query_result(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "top_return_reasons",
            "--data-dir",
            sample_dir,
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_queries_run_against_warehouse(spark, loaded):
    assert rows(cli.QUERIES["status_breakdown"](spark, loaded.store.root)) == [
        ("Terminado", 3)
    ]
    assert rows(
        cli.QUERIES["deduplicate_returns"](spark, loaded.store.root), "reason", "copies"
    ) == [("Rota", 2)]


def test_cli_trains_model_and_scores_trips(spark, loaded, data_root, tmp_path, capsys):
    model_args = ["--model", "failure", "--model-dir", str(tmp_path / "model")]
    cli.main(
        [
            "train",
            *model_args,
            "--data-dir",
            str(data_root / "sf0.001"),
            "--cutoff",
            "2026-01-19",
        ]
    )
    assert "roc_area" in capsys.readouterr().out
    cli.main(
        [
            "score",
            *model_args,
            "--data-dir",
            loaded.store.root,
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    assert [
        0 < risk < 1
        for (risk,) in rows(spark.read.parquet(str(tmp_path / "out")), "risk")
    ] == [True] * 3


def test_cli_ingestion_and_validation_commands_print_results(loaded, tmp_path, capsys):
    extracts_path = write_files(
        tmp_path / "csv", {"monday.csv": make_csv_bytes(make_sheet_grid(TRIPS, [TRIP]))}
    )
    raw_path = write_landing_file(make_sheet_table([TRIP], TRIPS), tmp_path / "raw")
    feed_path = write_landing_file(
        make_update_table([make_message(1, "08:15", **TRIP)]), tmp_path / "feed"
    )
    args_by_expected_output = {
        "monday.csv": [
            "load-extracts",
            "--source",
            extracts_path,
            "--sheet",
            "trips",
            "--warehouse",
        ],
        "2026-03-02": ["load-new-files", "--source", raw_path, "--output-dir"],
        "no_address": [
            "check-dispatch",
            "--warehouse",
            loaded.store.root,
            "--output-dir",
        ],
        "08:00:00": [
            "stream",
            "--job",
            "hourly-kpis",
            "--landing",
            feed_path,
            "--output-dir",
        ],
    }
    for expected_output, args in args_by_expected_output.items():
        cli.main([*args, str(tmp_path / args[0])])
        assert expected_output in capsys.readouterr().out
