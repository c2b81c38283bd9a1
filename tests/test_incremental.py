"""Tests for incremental tables under replays, late-arriving rows and interrupted writes."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, concat, format_string, isnull, lit, sha2

from doorstep import folders
from doorstep.incremental.current import CurrentTrips
from doorstep.incremental.deliveries import split_in_order
from doorstep.incremental.fact import IncrementalFact
from doorstep.incremental.history import trip_status_history
from doorstep.incremental.merchants import MerchantKpis
from doorstep.layers.kpis import merchant_kpis
from doorstep.layers.silver import silver_trips
from doorstep.layers.star import trip_fact
from doorstep.scratch import materialize
from doorstep.session import configured
from doorstep.sinks.batches import DELETED, KeyedTable
from tests.builders import at, make_message, make_raw_df, make_trips_df, make_updates_df
from tests.compare import rows
from tests.costs import measured
from tests.faults import stopping_before


@pytest.fixture
def sharing_small_files(monkeypatch):
    monkeypatch.setattr("doorstep.sinks.batches.MIN_SHARED_FILE_BYTES", 0)


@pytest.mark.parametrize(("snapshot_every", "min_shared_bytes"), [(4, 1 << 20), (1, 0)])
def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch, snapshot_every, min_shared_bytes
):
    monkeypatch.setattr(
        "doorstep.sinks.batches.MIN_SHARED_FILE_BYTES", min_shared_bytes
    )
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": None, "c": 2},
        {None: 3},
        {},
        {"a": 5, "b": None},
        {"c": 6, "x": None},
    ]
    states = [{}]
    for batch_id, batch in enumerate(batches):
        table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every)
        changes = spark.createDataFrame(
            list(batch.items()), "key string, value int"
        ).coalesce(1)
        table.upsert(changes.withColumn(DELETED, isnull("value")), batch_id)
        states.append(
            {key: value for key, value in (states[-1] | batch).items() if value}
        )
        assert dict(rows(table.read())) == states[-1] and table.read().count() == len(
            states[-1]
        )

    assert folders.exists(spark, str(tmp_path / "snapshots"))
    assert dict(rows(table.read(before=3))) == states[3]
    lookup_keys = spark.createDataFrame([("b",), ("c",), (None,)], "key string")
    assert rows(table.look_up(lookup_keys)) == [(None, 3), ("c", 6)]
    assert rows(table.look_up(lookup_keys, columns=[])) == [(None,), ("c",)]


def test_key_lookup_skips_most_rows_of_large_initial_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    key = format_string("s%07d", "id").alias("key")
    table.upsert(spark.range(1_000_000).select(key).repartition(2), 0)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.look_up(
            spark.range(999_900, 1_000_000).union(spark.range(7, 8)).select(key)
        )
        assert len(matched_df.collect()) == 101
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 100_000
    )


def test_reads_do_not_use_superseded_directories(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=1)
    for batch_id in range(3):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    superseded_dirs = table.superseded()
    input_files = [*table.read().inputFiles(), *table.read(before=2).inputFiles()]
    assert len(superseded_dirs) == 2 and not any(
        path in file for path in superseded_dirs for file in input_files
    )


def test_snapshot_rewrites_only_files_with_changed_keys(
    spark, tmp_path, sharing_small_files
):
    root = tmp_path / "a table"
    table = KeyedTable(spark, str(root), ["id"], snapshot_every=2)
    table.upsert(
        spark.range(0, 1000, numPartitions=10).withColumn("value", lit("old")), 0
    )
    changes = spark.createDataFrame(
        [(250, "new"), (5000, "new")], "id long, value string"
    )
    with stopping_before("snapshots"):
        table.upsert(changes, 1)
    table.upsert(changes, 1)

    assert rows(spark.read.parquet(f"{root}/snapshots/batch-*"), "id") == [
        (n,) for n in [*range(200, 300), 5000]
    ]
    expected = dict.fromkeys(range(1000), "old") | {250: "new", 5000: "new"}
    assert rows(KeyedTable(spark, str(root), ["id"]).read()) == sorted(expected.items())


def test_files_reused_by_snapshot_are_not_superseded(
    spark, tmp_path, sharing_small_files
):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=1)
    for batch_id, changes in enumerate(
        [spark.range(0, 30, numPartitions=3), spark.range(1), spark.range(10, 11)]
    ):
        table.upsert(changes, batch_id)
    superseded_paths = table.superseded()
    input_files = [*table.read().inputFiles(), *table.read(before=2).inputFiles()]
    assert not any(path in file for path in superseded_paths for file in input_files)
    assert (
        sum(path.endswith(".parquet") for path in superseded_paths) == 1
        and table.read().count() == 30
    )


def test_upsert_rejects_out_of_order_batch_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(1), 5)
    with pytest.raises(ValueError, match="must ascend"):
        table.upsert(spark.range(1), 4)


def test_split_in_order_preserves_rows_and_keeps_ties_in_one_batch(spark):
    df = spark.range(100).select((col("id") / 10).cast("int").alias("value"))
    batches = [
        [value for (value,) in rows(batch)] for batch in split_in_order(df, "value", 3)
    ]
    assert sum(batches, []) == [n // 10 for n in range(100)]
    assert all(batch and len(batch) % 10 == 0 for batch in batches)


@pytest.mark.parametrize("stopped_at", ["trip_fact", "loaded_files"])
def test_files_are_loaded_exactly_once_after_interrupted_write(
    spark, tmp_path, stopped_at
):
    days = {
        "a": ["2026-03-01", "2026-03-01"],
        "b": ["2026-03-02", "2026-03-01"],
        "c": [None, "2026-03-02"],
    }
    raw_df = make_raw_df(
        spark,
        [
            {"source_file": file, "promised_at": day}
            for file in days
            for day in days[file]
        ],
    )

    def load_files(*files):
        IncrementalFact(spark, str(tmp_path)).load(
            raw_df.filter(col("source_file").isin(*files))
        )

    load_files("a")
    with stopping_before(stopped_at):
        load_files("a", "b")
    load_files("b", "c")
    load_files("a", "b", "c")

    fact = IncrementalFact(spark, str(tmp_path))
    assert rows(fact.read().drop("source_file")) == rows(
        trip_fact(silver_trips(raw_df))
    )
    assert rows(fact.loaded_files(), "source_file", "trips") == [
        ("a", 2),
        ("b", 2),
        ("c", 2),
    ]
    assert rows(fact.daily_totals(), "date_key", "trips", "files") == [
        (None, 1, 1),
        (date(2026, 3, 1), 3, 2),
        (date(2026, 3, 2), 2, 2),
    ]


def test_merge_keeps_latest_update_regardless_of_arrival_order(spark, tmp_path):
    def merge_batch(batch_id, messages):
        CurrentTrips(spark, str(tmp_path)).merge(
            make_updates_df(spark, messages), batch_id
        )

    hubs = [("s1", "x"), ("s1", "last"), ("s2", "x")]
    initial_rows = [
        {"suborder_id": key, "hub": hub, "vehicle": "v"} for key, hub in hubs
    ]
    null_key_message = make_message(7, "10:00")
    batch_1 = [
        make_message(5, "10:00", suborder_id="s2", hub="new"),
        make_message(6, "10:00", suborder_id="s3"),
        null_key_message,
    ]
    batch_2 = [
        make_message(9, "09:00", suborder_id="s2", hub="late"),
        make_message(8, "10:00", suborder_id="s3", hub="tie"),
    ]
    CurrentTrips(spark, str(tmp_path)).start(make_trips_df(spark, [*initial_rows, {}]))
    merge_batch(1, batch_1 + batch_1)
    with stopping_before("current_trips"):
        merge_batch(2, batch_2)
    merge_batch(2, batch_2)
    merge_batch(1, batch_1)
    merge_batch(3, batch_1)

    trips = CurrentTrips(spark, str(tmp_path))
    assert rows(
        trips.read(), "suborder_id", "hub", "vehicle", "update_id", "origin"
    ) == [
        ("s1", "last", "v", None, "kept"),
        ("s2", "new", None, 5, "updated"),
        ("s3", "tie", None, 8, "inserted"),
    ]
    assert rows(trips.quarantined(), "update_id") == [(7,)]


@pytest.mark.parametrize("max_unsifted", [0, 1000])
def test_initial_load_and_read_do_not_shuffle_full_rows(
    spark, tmp_path, monkeypatch, max_unsifted
):
    monkeypatch.setattr("doorstep.sinks.batches.MAX_UNSIFTED_KEYS", max_unsifted)
    address = concat(
        *(sha2((col("id") * 8 + n).cast("string"), 512) for n in range(8))
    ).alias("address")
    columns = [(col("id") % 4000).cast("string").alias("suborder_id"), address]
    changed_at = lit("2026-03-02").cast("timestamp_ntz").alias("changed_at")
    trips = CurrentTrips(spark, str(tmp_path))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        trips.start(spark.range(5000).select(col("id").alias("row_id"), *columns))
        trips.merge(
            spark.range(10).select(col("id").alias("update_id"), changed_at, *columns),
            1,
        )
        origins = [trip.origin for trip in trips.read().collect()]
    assert sorted(origins) == ["kept"] * 3990 + ["updated"] * 10
    assert 0 < metrics.shuffled < 5000 * 1024 / 10


def materialize_updates(spark, suborder_ids, first_id=0, copies=1):
    """Materialize updates with long synthetic addresses; a higher update ID means a newer update."""
    address = concat(*(sha2((col("id") * 8 + n).cast("string"), 512) for n in range(8)))
    columns = {
        "update_id": col("id") + first_id,
        "changed_at": lit("2026-03-02").cast("timestamp_ntz"),
        "suborder_id": (col("id") % len(suborder_ids) + suborder_ids.start).cast(
            "string"
        ),
        "address": address,
    }
    return materialize(
        spark.range(len(suborder_ids) * copies).withColumns(columns).drop("id")
    )


def materialize_sheet(spark, suborder_ids, copies=1):
    return (
        materialize_updates(spark, suborder_ids, copies=copies)
        .drop("changed_at")
        .withColumnRenamed("update_id", "row_id")
    )


def test_initial_load_merge_and_read_avoid_redundant_scans(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("doorstep.sinks.batches.MAX_UNSIFTED_KEYS", 0)
    initial_df = materialize_sheet(spark, range(2000), copies=2)
    updates_df = materialize_updates(spark, range(1990, 2010), copies=500)
    trips = CurrentTrips(spark, str(tmp_path))
    with measured(spark) as load_metrics:
        trips.start(initial_df)
    with measured(spark) as merge_metrics:
        trips.merge(updates_df, 1)
    with measured(spark) as read_metrics:
        origin_counts = rows(trips.read().groupBy("origin").count())
    assert origin_counts == [("inserted", 10), ("kept", 1990), ("updated", 10)]
    assert (
        load_metrics.rows_read // 4000,
        merge_metrics.rows_read // 10_000,
        read_metrics.rows_read // 2000,
    ) == (2, 2, 1)


def test_merge_does_not_shuffle_full_target_rows(spark, tmp_path):
    trips = CurrentTrips(spark, str(tmp_path))
    trips.start(materialize_sheet(spark, range(1000)))
    trips.merge(materialize_updates(spark, range(1000)), 1)
    short_address_updates = materialize_updates(
        spark, range(1000), first_id=1000
    ).withColumn("address", lit("x"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        trips.merge(short_address_updates, 2)
    assert rows(trips.read(), "address") == [("x",)] * 1000
    assert 0 < metrics.shuffled < 1000 * 1024 / 2


@pytest.mark.parametrize("snapshot_every", [2, 32])
def test_inserted_suborder_is_updated_before_and_after_snapshot(
    spark, tmp_path, monkeypatch, snapshot_every
):
    monkeypatch.setattr("doorstep.sinks.batches.MAX_UNSIFTED_KEYS", 0)
    monkeypatch.setattr(
        "doorstep.incremental.current.KeyedTable",
        partial(KeyedTable, snapshot_every=snapshot_every),
    )
    trips = CurrentTrips(spark, str(tmp_path))
    trips.start(
        make_trips_df(spark, [{"suborder_id": key} for key in ("s1", "", "", None)])
    )
    for batch_id in (1, 2):
        messages = [
            make_message(10 * batch_id + n, "08:00", suborder_id=key)
            for n, key in enumerate(["", "s2", None])
        ]
        trips.merge(make_updates_df(spark, messages * 2), batch_id)
    expected = [("", 20, "updated"), ("s1", None, "kept"), ("s2", 21, "inserted")]
    assert rows(trips.read(), "suborder_id", "update_id", "origin") == expected

    trips.merge(make_updates_df(spark, []), 3)
    assert rows(trips.read(), "suborder_id", "update_id", "origin") == expected
    assert rows(trips.quarantined(), "update_id") == [(12,), (22,)]


def test_merchant_kpis_retract_replaced_rows(spark, tmp_path):
    def make_row(suborder, merchant, route, volume):
        return {
            "suborder_id": suborder,
            "merchant": merchant,
            "route_id": route,
            "vehicle": "v",
            "volume_m3": volume,
        }

    initial_rows = [
        make_row("s1", "alfa", "r1", "1e300"),
        make_row("s2", "alfa", "r1", "0.1"),
        make_row("s3", "beta", "r2", "0.2"),
    ]
    changes = [("s1", "alfa", "r3", "0.7"), ("s3", "alfa", "r3", None)]
    changes += [("s2", "beta", "r2", "3"), ("s3", None, "r3", "1")]
    messages = [
        make_message(n, "08:00", **make_row(*change))
        for n, change in enumerate(changes)
    ]
    trips = CurrentTrips(spark, str(tmp_path))
    kpis = MerchantKpis(spark, str(tmp_path))
    trips.start(make_trips_df(spark, initial_rows))
    trips.merge(make_updates_df(spark, messages[:2]), 1)
    kpis.catch_up(trips)
    assert rows(
        kpis.read(), "merchant", "trips", "routes", "vehicles", "volume_m3"
    ) == [("Alfa", 3, 2, 1, 0.8)]

    trips.merge(make_updates_df(spark, messages), 2)
    with stopping_before("merchant_kpis"):
        kpis.catch_up(trips)
    for _ in range(2):
        MerchantKpis(spark, str(tmp_path)).catch_up(trips)
    assert rows(kpis.read()) == rows(merchant_kpis(trips.read()))
    assert rows(kpis.read(), "merchant", "routes") == [("Alfa", 1), ("Beta", 1)]


def test_retracting_extreme_volume_does_not_lose_precision(spark, tmp_path):
    volumes = {"s1": "1e300", "s2": "2000000", "s3": "0.5"}
    initial_rows = [
        {"suborder_id": key, "merchant": "a", "volume_m3": volume}
        for key, volume in volumes.items()
    ]
    trips = CurrentTrips(spark, str(tmp_path))
    kpis = MerchantKpis(spark, str(tmp_path))
    trips.start(make_trips_df(spark, initial_rows))
    trips.merge(
        make_updates_df(
            spark, [make_message(1, "08:00", **initial_rows[0] | {"volume_m3": "0.25"})]
        ),
        1,
    )
    kpis.catch_up(trips)
    assert rows(kpis.read(), "volume_m3") == [(2000000.75,)]


def test_history_starts_new_version_only_on_status_or_route_change(spark):
    changes = [
        (4, "10:00", None, "r1", "a"),
        (1, "08:00", "planificado", "r1", "a"),
        (2, "09:00", "Planificado", "r1", "b"),
        (3, "10:00", "Pendiente", "r1", "b"),
        (5, "11:00", None, "r1", "b"),
    ]
    messages = [
        make_message(n, time, suborder_id="s", status=s, route_id=r, hub=hub)
        for n, time, s, r, hub in changes
    ]
    assert rows(
        trip_status_history(make_updates_df(spark, messages * 2)).drop(
            "suborder_id", "route_id"
        )
    ) == [
        (1, "Planificado", at("08:00"), at("10:00"), 2),
        (2, "Pendiente", at("10:00"), at("10:00"), 1),
        (3, None, at("10:00"), None, 2),
    ]
