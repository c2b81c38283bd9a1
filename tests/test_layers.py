"""Tests for the silver and gold layers on small inputs with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from doorstep.layers import gold, kpis, quality, silver, star
from doorstep.operators.columns import MissingColumnsError
from doorstep.reports import panels
from doorstep.sheets import RETURNS
from tests.builders import make_raw_df, make_returns_df, make_trips_df
from tests.compare import rows

TRIP_COLUMNS = "suborder_id status vehicle route_id merchant region volume_m3 promised_at delivered_at is_active".split()
FIRST_TRIP = (
    "s1",
    " terminado ",
    "AB12CD",
    "r1",
    "zeta store",
    "Sur",
    '"0.5"',
    "2026-03-02",
    "2026-03-02 23:59:59",
    "True",
)
EDGE_TRIPS = [
    FIRST_TRIP,
    (
        "s2",
        "TERMINADO",
        "AB12CD",
        "r1",
        "ALFA-MART",
        " Norte ",
        " 0.25 ",
        "2026-03-02",
        "2026-03-03 00:00:00",
        "False",
    ),
    (
        "s3",
        "Pendiente",
        "AB12CD",
        "r2",
        "Zeta Store",
        "Sur",
        None,
        "2026-03-02",
        "2026-03-01 23:00:00",
        "true",
    ),
    (
        None,
        "Planificado",
        "EF34GH",
        "r3",
        "Zeta Store",
        "Sur",
        "1e-3",
        "2026-03-07",
        None,
        "1",
    ),
    (
        "s5",
        None,
        "EF34GH",
        None,
        "alfa-mart",
        "Norte",
        "1",
        "not a date",
        "2026-03-02 10:00:00",
        None,
    ),
    (
        "s6",
        "Terminado",
        None,
        "r3",
        None,
        "Ñuble",
        "2",
        "2026-02-27",
        "2026-03-02 08:00:00",
        "True",
    ),
    (
        "s7",
        "Terminado",
        "IJ56KL",
        "r4",
        "o'hara",
        "Sur",
        None,
        "2026-03-02 23:00",
        "2026-03-03 01:00:00",
        "True",
    ),
    FIRST_TRIP,
]
EDGE_RETURNS = [
    ("e1", "caja dañada", "2026-03-02"),
    ("e2", "CAJA DAÑADA ", "2026-03-03"),
    ("e3", "Caja Dañada", "2026-03-02 12:00"),
    (None, "Caja Dañada", "2026-03-02"),
    ("e5", " ", "not a date"),
    ("e6", None, "2026-03-01"),
]


@pytest.fixture(scope="module")
def trips(spark):
    return make_trips_df(spark, [dict(zip(TRIP_COLUMNS, row)) for row in EDGE_TRIPS])


@pytest.fixture(scope="module")
def returns(spark):
    records = [
        dict(zip(["label_id", "reason", "returned_at"], row), trip_at="2026-03-02")
        for row in EDGE_RETURNS
    ]
    return make_returns_df(spark, records)


def test_delay_and_flags(trips):
    assert rows(
        trips, "row_id", "delay_days", "is_on_time", "is_undelivered", "is_active"
    ) == [
        (1, 0, 1, 0, True),
        (2, 1, 0, 0, False),
        (3, -1, 1, 1, None),
        (4, None, 0, 1, None),
        (5, None, 0, 1, None),
        (6, 3, 0, 0, True),
        (7, 0, 1, 0, True),
        (8, 0, 1, 0, True),
    ]


def test_days_to_return(returns):
    assert [days for _, days in rows(returns, "row_id", "days_to_return")] == [
        0,
        1,
        0,
        0,
        None,
        -1,
    ]


def test_delivery_kpis(trips, returns):
    assert rows(kpis.delivery_kpis(trips, returns)) == [
        (8, 5, 4, 50.0, 37.5, 0.5, 6, 75.0, 4, 3, 4.251)
    ]


def test_merchant_counts_skip_null_suborders_but_rates_do_not(trips):
    assert rows(kpis.merchant_kpis(trips)) == [
        ("Alfa-Mart", 2, 0, 0.0, 1.0, 1, 50.0, 1.25, 1, 2),
        ("O'Hara", 1, 1, 100.0, 0.0, 0, 0.0, 0.0, 1, 1),
        ("Zeta Store", 3, 3, 75.0, -0.33, 2, 50.0, 1.001, 3, 2),
    ]


def test_vehicle_kpis_sort_by_on_time_rate_with_lists_in_first_seen_order(trips):
    assert list(map(tuple, kpis.vehicle_kpis(trips.repartition(5)).collect())) == [
        ("IJ56KL", 1, 1, 100.0, 0.0, 0, "O'Hara", "Sur", 1),
        ("AB12CD", 4, 3, 75.0, 0.0, 1, "Zeta Store, Alfa-Mart", "Sur, Norte", 2),
        ("EF34GH", 1, 0, 0.0, None, 2, "Zeta Store, Alfa-Mart", "Sur, Norte", 1),
    ]


def test_return_reasons_sort_by_count_descending_and_round_half_to_even(returns):
    assert list(map(tuple, kpis.return_reason_kpis(returns).collect())) == [
        ("Caja Dañada", 3, 0.2, 75.0),
        ("", 1, None, 25.0),
    ]
    assert rows(panels.return_reason_mix(returns, "none")) == [
        ("Caja Dañada", 4, 66.7),
        ("none", 2, 33.3),
    ]


def test_calendar_dim_ignores_time_of_day(spark):
    records = [
        {"promised_at": "2026-03-01 18:00"},
        {"promised_at": "2026-03-03 09:00"},
        {},
    ]
    calendar = star.calendar_dim(make_trips_df(spark, records))
    assert rows(calendar, "date_key") == [(date(2026, 3, day),) for day in (1, 2, 3)]


def test_deduplicate_trips_counts_and_removes_duplicates(trips):
    deduplicated_df = silver.deduplicate_trips(trips)
    assert rows(deduplicated_df, "row_id", "copies") == [
        (1, 2),
        *((row_id, 1) for row_id in range(2, 8)),
    ]
    assert silver.deduplicate_trips(deduplicated_df).count() == 7


def test_merchants_are_listed_in_first_seen_order(spark):
    raw_df = make_raw_df(
        spark, [{"merchant": name} for name in ("zeta", None, "alfa", " ZETA", " ")]
    )
    assert list(map(tuple, quality.distinct_merchants(raw_df).collect())) == [
        ("Zeta", 2, 2, 1),
        (None, 0, 1, 2),
        ("Alfa", 1, 1, 3),
        ("", 1, 1, 5),
    ]


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="VIAJES DIARIOS lacks volumen, fechapactada"
    ):
        silver.silver_trips(make_raw_df(spark, []).drop("volumen", "fechapactada"))


def test_returns_text_columns_are_optional_but_date_columns_are_required(spark):
    raw_df = make_raw_df(spark, [{"vehicle": "AB12CD"}], RETURNS)
    cleaned_df = silver.silver_returns(raw_df.drop("seller", "observaciones"))
    assert "seller" not in cleaned_df.columns and rows(cleaned_df, "vehicle") == [
        ("Ab12Cd",)
    ]
    with pytest.raises(MissingColumnsError, match="fecha_viaje"):
        silver.silver_returns(raw_df.drop("fecha_viaje"))


def test_silver_keeps_unknown_columns_and_drops_lineage_columns(spark):
    extra_columns = {
        "Turno.1 (a `b`)": lit(" PM"),
        "_file": lit("x"),
        "unnamed_3": lit("x"),
    }
    cleaned_df = silver.silver_trips(
        make_raw_df(spark, [{}]).withColumns(extra_columns)
    )
    assert cleaned_df.first()["Turno.1 (a `b`)"] == " PM"
    assert not {"_file", "unnamed_3", "source_file"} & set(cleaned_df.columns)


def test_reconciliation_fails_when_gold_is_stale(trips, returns):
    stale_tables = gold.gold_tables(trips.filter("row_id < 8"), returns)
    with pytest.raises(Exception, match="accounts for 7 of 8 source rows"):
        quality.layer_reconciliation(trips, returns, stale_tables).count()


@pytest.mark.parametrize("chosen", ["true", "false", "row_id = 5", "row_id = 6"])
def test_gold_summaries_match_with_and_without_shared_scans(trips, returns, chosen):
    def collect_summaries(share_scans):
        tables = gold.gold_tables(
            trips.filter(chosen), returns.filter(chosen), share_scans
        )
        return {
            name: (tables[name].dtypes, rows(tables[name])) for name in gold.SUMMARIES
        }

    assert collect_summaries(True) == collect_summaries(False)


@pytest.mark.parametrize("share_scans", [False, True])
def test_kpis_handle_shared_empty_and_null_routes_and_vehicles(
    spark, returns, spread_out, share_scans
):
    assignments = [
        ("a", "r1"),
        ("a", "r1"),
        ("b", "r1"),
        ("", ""),
        ("b", None),
        (None, "r1"),
        (None, "r2"),
        (None, None),
    ]
    trips = make_trips_df(
        spark,
        [
            {"row_id": 1, "vehicle": vehicle, "route_id": route}
            for vehicle, route in assignments
        ],
    )
    tables = gold.gold_tables(trips, returns, share_scans)
    assert rows(
        tables[gold.DELIVERY_KPIS], "trips", "routes", "vehicles", "return_count"
    ) == [(8, 3, 3, 6)]
    vehicles = rows(
        tables[gold.VEHICLE_KPIS], "vehicle", "undelivered", "routes", "merchants"
    )
    assert vehicles == [("", 1, 1, ""), ("a", 2, 1, ""), ("b", 2, 1, "")]
