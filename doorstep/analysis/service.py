"""Service-level metrics over time, per order and per delivery attempt.

Window functions run only on rows pre-aggregated by day or week, so window partition size is bounded by
the date range rather than by a hub's or merchant's trip volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    grouping,
    isnull,
    lead,
    least,
    lit,
    min_by,
    rank,
    row_number,
    sequence,
    stack,
    struct,
    trunc,
    unix_date,
    weekofyear,
    when,
)

from doorstep.functions import measures
from doorstep.functions.numbers import percent
from doorstep.functions.outcomes import is_attempt, is_completed
from doorstep.functions.times import date_key, week_start, year_month
from doorstep.operators.columns import all_not_null

TRAILING_DAYS = 7


def kpi_cube(fact_df: DataFrame) -> DataFrame:
    """Aggregate KPIs by merchant, region and month, including all subtotals.

    ``grouping_level`` is a bitmask of the rolled-up dimensions (merchant = 4, region = 2, month = 1) that
    distinguishes subtotals from null dimension values.

    Distinct route counts are not additive, because a route can span many cells. Trips are therefore
    pre-aggregated by route, region and month, with and without merchant, then repartitioned to co-locate each
    route's few rows per grouping set. Flagging only the route's first row in each cell makes the count
    additive, so no task holds aggregation state per route and level.
    """
    dimensions = ["merchant", "region", "year_month"]
    grain_cols = [*dimensions, "route_id"]
    level = col("grouping_level")
    route_keys = ["merchant", "route_id", "grouping_level"]
    region_window, month_window = (
        Window.partitionBy(route_keys).orderBy(name)
        for name in ("region", "year_month")
    )
    # Flag the route's first row per cell for each rollup: none, month, region, and both.
    first_row_flags = array(
        lit(True),
        row_number().over(region_window) == rank().over(region_window),
        row_number().over(month_window) == rank().over(month_window),
        row_number().over(region_window) == 1,
    )
    route_count = count_if(
        all_not_null("route_id") & col("counts_route")[level % 4]
    ).alias("routes")
    cube_df = (
        fact_df.withColumn("year_month", trunc("date_key", "month"))
        .groupingSets([grain_cols, grain_cols[1:]], *grain_cols)
        .agg(
            (4 * grouping("merchant")).cast("int").alias("grouping_level"),
            *measures.aggregate_trip_metrics(),
        )
        .repartition("merchant", "route_id")
        .withColumn("counts_route", first_row_flags)
        .withColumn("grouping_level", explode(sequence(level, level + 3)))
        .withColumn("region", when(level.bitwiseAND(2) == 0, col("region")))
        .withColumn("year_month", when(level.bitwiseAND(1) == 0, col("year_month")))
        .groupBy(level, *dimensions)
        .agg(*measures.sum_metrics(), route_count)
    )
    return cube_df.withColumn("year_month", year_month(col("year_month"))).select(
        "grouping_level",
        *dimensions,
        col("n_rows").alias("trips"),
        col("n_on_time").alias("on_time"),
        col("n_undelivered").alias("undelivered"),
        measures.avg_delay_days(None),
        measures.volume_m3(),
        "routes",
    )


def weekly_service_trend(fact_df: DataFrame) -> DataFrame:
    """Return weekly KPIs per hub with the previous week's values, which are null if that week had no trips."""
    weekly_df = (
        fact_df.filter(all_not_null("hub", "date_key"))
        .groupBy("hub", week_start(col("date_key")).alias("week_start"))
        .agg(
            count("*").alias("trips"),
            measures.flag_rate("is_on_time").alias("on_time_pct"),
            measures.flag_rate("is_undelivered").alias("undelivered_pct"),
        )
    )
    previous_week_window = (
        Window.partitionBy("hub").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    metric_cols = ["trips", "on_time_pct", "undelivered_pct"]
    return weekly_df.select(
        "hub",
        "week_start",
        weekofyear("week_start").alias("iso_week"),
        *metric_cols,
        *(
            F.max(name).over(previous_week_window).alias(f"previous_{name}")
            for name in metric_cols
        ),
    )


def rolling_merchant_service(fact_df: DataFrame) -> DataFrame:
    """Compute rolling seven-day trip counts, service rates and distinct vehicles per merchant and calendar day.

    Each vehicle is counted only on its latest active day in the window, so the distinct count can be
    computed as a sum.
    """
    vehicle_days_df = (
        fact_df.filter(all_not_null("merchant", "date_key"))
        .groupBy("merchant", "vehicle", "date_key")
        .agg(*measures.aggregate_trip_metrics())
    )
    next_active_date = lead("date_key").over(
        Window.partitionBy("merchant", "vehicle").orderBy("date_key")
    )
    gap_days = coalesce(datediff(next_active_date, "date_key"), lit(TRAILING_DAYS))
    daily_df = (
        vehicle_days_df.withColumn(
            "counts_for",
            when(all_not_null("vehicle"), least(gap_days, lit(TRAILING_DAYS))),
        )
        .groupBy("merchant", "date_key", "counts_for")
        .agg(*measures.sum_metrics(), count("*").alias("vehicles"))
    )

    day_offset = col("age")
    rolling_df = (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(TRAILING_DAYS - 1))))
        .groupBy("merchant", date_add("date_key", day_offset).alias("date_key"))
        .agg(
            measures.sum_or_zero(when(day_offset == 0, col("n_rows"))).alias("trips"),
            *measures.sum_metrics(),
            measures.sum_or_zero(
                when(day_offset < col("counts_for"), col("vehicles"))
            ).alias("vehicles_7d"),
        )
    )
    return rolling_df.filter(col("date_key") <= _last_day(fact_df)).select(
        "merchant",
        "date_key",
        "trips",
        col("n_rows").alias("trips_7d"),
        measures.on_time_pct(None).alias("on_time_pct_7d"),
        measures.undelivered_pct(None).alias("undelivered_pct_7d"),
        "vehicles_7d",
    )


def daily_overdue_backlog(fact_df: DataFrame) -> DataFrame:
    """Compute the count and average age of due but undelivered sub-orders per hub and day.

    A sub-order enters the backlog on its due date and leaves on its first delivery date. The backlog is a
    running sum of these +1/-1 events, which avoids exploding each sub-order into one row per day.
    """
    suborders_df = (
        fact_df.filter(all_not_null("suborder_id"))
        .groupBy("suborder_id")
        .agg(
            min_by("hub", "row_id").alias("hub"),
            F.min("date_key").alias("due"),
            F.min(when(is_completed(), date_key(col("delivered_at")))).alias("closed"),
            F.min("is_undelivered").alias("never_closed"),
        )
        .filter(
            all_not_null("due")
            & ((col("never_closed") == 1) | (col("closed") > col("due")))
        )
    )
    change = col("change")
    events_df = (
        suborders_df.select(
            "hub",
            "due",
            stack(lit(2), "due", lit(1), "closed", lit(-1)).alias("day", "change"),
        )
        .filter(all_not_null("day"))
        .groupBy("hub", "day")
        .agg(
            F.sum(change).alias("net"),
            count_if(change > 0).alias("entered"),
            F.sum(change * unix_date("due")).alias("net_due_days"),
        )
    )

    hub_window = Window.partitionBy("hub").orderBy("day")
    intervals_df = events_df.withColumns(
        {
            "overdue": F.sum("net").over(hub_window),
            "due_days": F.sum("net_due_days").over(hub_window),
            "until": date_sub(lead("day").over(hub_window), 1),
        }
    ).withColumn("until", least("until", _last_day(fact_df)))
    overdue = col("overdue")
    return (
        intervals_df.filter((overdue > 0) & (col("day") <= col("until")))
        .withColumn("date_key", explode(sequence("day", "until")))
        .select(
            "hub",
            "date_key",
            "overdue",
            when(col("date_key") == col("day"), col("entered"))
            .otherwise(0)
            .alias("newly_overdue"),
            ((unix_date("date_key") * overdue - col("due_days")) / overdue).alias(
                "avg_age_days"
            ),
        )
    )


def first_attempt_success(trips_df: DataFrame) -> DataFrame:
    """Compute the first-attempt delivery rate and attempts per sub-order by merchant. Each route is one attempt."""
    attempts_df = (
        trips_df.filter(is_attempt() & all_not_null("suborder_id", "route_id"))
        .groupBy("suborder_id", "route_id")
        .agg(
            bool_or(is_completed()).alias("succeeded"),
            F.min("route_started_at").alias("started_at"),
            F.min("row_id").alias("row_id"),
            min_by("merchant", "row_id").alias("merchant"),
        )
    )
    attempt_sort_key = struct(isnull("started_at"), "started_at", "route_id")
    suborders_df = attempts_df.groupBy("suborder_id").agg(
        min_by("merchant", "row_id").alias("merchant"),
        min_by("succeeded", attempt_sort_key).alias("first_time"),
        bool_or("succeeded").alias("delivered"),
        count("*").alias("attempts"),
    )
    return suborders_df.groupBy("merchant").agg(
        count("*").alias("suborders"),
        count_if("first_time").alias("first_time"),
        count_if("delivered").alias("delivered"),
        percent(count_if("first_time"), count("*")).alias("first_time_pct"),
        avg("attempts").alias("avg_attempts"),
        F.max("attempts").alias("max_attempts"),
    )


def order_fulfilment(trips_df: DataFrame) -> DataFrame:
    """Compute on-time in-full (OTIF) status for each customer order across its sub-orders and retries."""
    detail_keys = ["suborder_id", "route_id"]
    is_delivered = col("is_undelivered") == 0
    outcomes_df = (
        trips_df.filter(all_not_null("parent_order_id", "suborder_id"))
        .groupingSets(
            [["parent_order_id", key] for key in detail_keys],
            "parent_order_id",
            *detail_keys,
        )
        .agg(
            bool_or(is_delivered).alias("delivered"),
            bool_or(is_delivered & (col("is_on_time") == 1)).alias("on_time"),
            F.max(when(is_delivered, col("delivered_at"))).alias("delivered_at"),
        )
    )
    n_suborders = count("suborder_id")
    n_delivered, n_on_time = (
        count_if(all_not_null("suborder_id") & col(flag))
        for flag in ("delivered", "on_time")
    )
    return outcomes_df.groupBy("parent_order_id").agg(
        n_suborders.alias("suborders"),
        n_delivered.alias("delivered"),
        n_on_time.alias("on_time"),
        count("route_id").alias("routes"),
        (n_delivered == n_suborders).alias("in_full"),
        (n_on_time == n_suborders).alias("on_time_in_full"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def hub_merchant_dependence(fact_df: DataFrame) -> DataFrame:
    """Measure merchant concentration per hub and month, including the top merchant and its share of trips.

    ``effective_merchants`` is the inverse Herfindahl index: the number of equal-sized merchants that would give
    the same concentration. A hub can depend on a single merchant even when the network serves many.
    """
    merchant_counts_df = (
        fact_df.filter(all_not_null("hub", "merchant", "date_key"))
        .groupBy("hub", trunc("date_key", "month").alias("month"), "merchant")
        .agg(count("*").alias("trips"))
    )
    return merchant_counts_df.groupBy(
        "hub", year_month(col("month")).alias("year_month")
    ).agg(
        F.sum("trips").alias("trips"),
        count("*").alias("merchants"),
        min_by("merchant", struct(-col("trips"), "merchant")).alias("top_merchant"),
        percent(F.max("trips"), F.sum("trips")).alias("top_share_pct"),
        (F.pow(F.sum("trips"), 2) / F.sum(F.pow("trips", 2))).alias(
            "effective_merchants"
        ),
    )


def _last_day(fact_df: DataFrame) -> Column:
    """Return the latest ``date_key`` as a scalar subquery."""
    return fact_df.agg(F.max("date_key")).scalar()
