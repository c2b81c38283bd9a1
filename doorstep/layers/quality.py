"""Data quality reports on values that cleaning nulls out, merges or would reject."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from doorstep.functions import measures
from doorstep.functions.numbers import is_unreadable_number, parse_boolean
from doorstep.functions.text import fold_accents, title_text
from doorstep.functions.times import coerce_timestamp, elapsed_minutes
from doorstep.layers import gold
from doorstep.layers.kpis import aggregate_network_totals
from doorstep.layers.silver import DATE_COLUMNS, SILVER_TABLES, clean_names, with_row_id
from doorstep.operators.columns import union_all
from doorstep.operators.grouping import value_counts
from doorstep.operators.joins import lookup_join
from doorstep.sheets import TRIPS, Sheet


class DataQualityError(ValueError):
    """Raised when data violates a quality rule that the job enforces."""


def quality_summary(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Summarize row counts, rates, volume and fleet size in one row to sanity-check a silver load."""
    return aggregate_network_totals(trips, returns).select(
        col("n_rows").alias("trips"),
        measures.on_time_pct(1),
        measures.undelivered_pct(1),
        measures.volume_m3(),
        "routes",
        "vehicles",
        "return_count",
    )


def trip_counts(trips: DataFrame) -> DataFrame:
    """Count ``rows`` by merchant, and by status and date null pattern (flagged ``by_status``), in a single scan.

    Dates are reduced to true or null. A separate grouping set for merchants keeps group cardinality low.
    """
    date_cols = DATE_COLUMNS[TRIPS]
    flagged = trips.withColumns(
        {name: when(isnotnull(name), True) for name in date_cols}
    )
    grouped = flagged.groupingSets(
        [["merchant"], ["status", *date_cols]], "merchant", "status", *date_cols
    )
    return grouped.agg(
        count("*").alias("rows"), (grouping("status") == 0).alias("by_status")
    )


def null_profile(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count nulls in each of ``columns`` in one scan. ``weight`` names the row count column of pre-aggregated input."""
    row_weight = lit(1) if weight is None else col(weight)
    null_counts = df.agg(
        *(
            measures.sum_or_zero(when(isnull(name), row_weight)).alias(name)
            for name in columns
        )
    )
    return null_counts.unpivot([], list(columns), "column_name", "nulls")


def date_null_profile(
    bronze: Mapping[Sheet, DataFrame], date_formats: Sequence[str] = ()
) -> DataFrame:
    """Profile each date column: null count after parsing, nulls caused by parse failures, and date range."""
    return union_all(
        _date_profile(df, sheet, date_formats) for sheet, df in bronze.items()
    )


def _date_profile(
    bronze: DataFrame, sheet: Sheet, date_formats: Sequence[str]
) -> DataFrame:
    parse_exprs = {
        f"{name}_parsed": coerce_timestamp(col(name), date_formats)
        for name in DATE_COLUMNS[sheet]
    }
    profiles = (
        struct(
            lit(SILVER_TABLES[sheet]).alias("table_name"),
            lit(raw_col).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(parsed_col)).alias("nulls"),
            (count(raw_col) - count(parsed_col)).alias("unreadable"),
            F.min(parsed_col).alias("earliest"),
            F.max(parsed_col).alias("latest"),
        )
        for raw_col, parsed_col in zip(DATE_COLUMNS[sheet], parse_exprs)
    )
    parsed = clean_names(bronze, sheet).withColumns(parse_exprs)
    return parsed.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def volume_validation(bronze_trips: DataFrame, strict: bool = False) -> DataFrame:
    """Return trips whose volume is present but not numeric. If ``strict`` is set, raise when any are found."""
    invalid_rows = (
        with_row_id(bronze_trips)
        .filter(is_unreadable_number(col("volumen")))
        .select("row_id", _source_file(bronze_trips), "suborden", "volumen")
        .toDF("row_id", "source_file", "suborder_id", "raw_volume")
    )
    if strict and (row := invalid_rows.first()):
        raise DataQualityError(
            f"Unreadable volume {row.raw_volume!r} in row {row.row_id} of {row.source_file}"
        )
    return invalid_rows


def source_file_quality(bronze_trips: DataFrame) -> DataFrame:
    """Count rows, empty rows and unparseable values per source file, to trace a bad export to its owner."""
    raw_cols = {column.clean: col(column.raw) for column in TRIPS.columns}
    invalid_date_counts = (
        count(raw_cols[name]) - count(coerce_timestamp(raw_cols[name]))
        for name in DATE_COLUMNS[TRIPS]
    )
    return bronze_trips.groupBy(_source_file(bronze_trips)).agg(
        count("*").alias("trips"),
        count_if(coalesce(*raw_cols.values()).isNull()).alias("empty_rows"),
        sum(invalid_date_counts).alias("unreadable_dates"),
        count_if(is_unreadable_number(raw_cols["volume_m3"])).alias(
            "unreadable_volumes"
        ),
        (
            count(raw_cols["is_active"]) - count(parse_boolean(raw_cols["is_active"]))
        ).alias("unreadable_flags"),
    )


def _source_file(bronze: DataFrame) -> Column:
    return col("source_file" if "source_file" in bronze.columns else "_file").alias(
        "source_file"
    )


def feed_lateness(updates: DataFrame) -> DataFrame:
    """Report arrival delays and duplicates of cleaned change events per hub, to show how far live metrics can lag."""
    messages = updates.groupBy("update_id", "hub", "changed_at", "received_at").count()
    lag_minutes = elapsed_minutes(col("changed_at"), col("received_at"))
    return messages.groupBy("hub").agg(
        count("*").alias("messages"),
        F.sum(col("count") - 1).alias("repeats"),
        count_if(lag_minutes > 60).alias("over_an_hour"),
        count_if(lag_minutes > 24 * 60).alias("over_a_day"),
        F.max(lag_minutes).alias("max_minutes_late"),
    )


def distinct_merchants(bronze_trips: DataFrame) -> DataFrame:
    """List normalized merchants, including null, in first-seen order with the number of raw spellings of each."""
    spellings = (
        clean_names(bronze_trips, TRIPS)
        .groupBy(col("merchant").alias("spelling"))
        .agg(count("*").alias("trips"), F.min("row_id").alias("first_row_id"))
    )
    merchants = spellings.groupBy(title_text(col("spelling")).alias("merchant")).agg(
        count("spelling").alias("spellings"),
        F.sum("trips").alias("trips"),
        F.min("first_row_id").alias("first_row_id"),
    )
    return merchants.orderBy("first_row_id")


def fold_region_names(trips: DataFrame) -> DataFrame:
    """Normalize accents and whitespace in each region name, adding trip and spelling counts per normalized name."""
    regions = value_counts(trips, "region", "trips").select(
        "region", fold_accents(col("region")).alias("folded_region"), "trips"
    )
    normalized_totals = regions.groupBy("folded_region").agg(
        F.sum("trips").alias("folded_trips"), count("*").alias("spellings")
    )
    return lookup_join(regions, normalized_totals, ["folded_region"])


def layer_reconciliation(
    trips: DataFrame, returns: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile silver row counts against the three aggregated gold ``tables``.

    Each silver row must be counted in gold, have a null grouping key, or have a null in the counted ID column.
    The query fails if a table does not reconcile, for example when gold is stale.
    """
    checks = [
        (
            trips,
            "suborder_id",
            "trips",
            {gold.MERCHANT_KPIS: "merchant", gold.VEHICLE_KPIS: "vehicle"},
        ),
        (returns, "label_id", "return_count", {gold.RETURN_REASON_KPIS: "reason"}),
    ]
    count_dfs = []
    for source, id_col, count_col, group_keys in checks:
        source_counts = (
            struct(
                lit(name).alias("table_name"),
                count("*").alias("source_rows"),
                count_if(isnull(key)).alias("null_key_rows"),
                count_if(isnotnull(key) & isnull(id_col)).alias("null_id_rows"),
            )
            for name, key in group_keys.items()
        )
        gold_counts = [
            count("*").alias("gold_rows"),
            measures.sum_or_zero(count_col).alias("counted_rows"),
        ]
        count_dfs.append(
            source.agg(array(*source_counts).alias("losses")).select(inline("losses"))
        )
        count_dfs += [
            tables[name].agg(lit(name).alias("table_name"), *gold_counts)
            for name in group_keys
        ]
    all_counts = union_all(count_dfs)
    totals = all_counts.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in all_counts.columns[1:])
    )
    reconciled_rows = col("null_key_rows") + col("null_id_rows") + col("counted_rows")
    message = format_string(
        "%s accounts for %d of %d source rows",
        "table_name",
        reconciled_rows,
        "source_rows",
    )
    return totals.filter(
        assert_true(reconciled_rows == col("source_rows"), message).isNull()
    )
