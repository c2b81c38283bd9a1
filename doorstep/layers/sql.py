"""DuckDB SQL equivalents of the layer queries."""

from doorstep.functions.sql import (
    count_if_sql,
    days_between,
    normalize_text_sql,
    iso_timestamp,
    minutes_between,
    quoted_number,
    round_sql,
    strip_sql,
    title_case_sql,
    unquote_sql,
)


def clean_trips_sql(table: str, leading_cols: str) -> str:
    """Build SQL that selects ``leading_cols`` from a raw trips table, followed by the cleaned silver columns."""
    return f"""
SELECT *, {days_between("promised_at", "delivered_at")} AS delay_days,
    coalesce(delay_days <= 0, false)::INT AS is_on_time,
    (status IS DISTINCT FROM 'Terminado')::INT AS is_undelivered
FROM (
    SELECT {leading_cols}, suborden AS suborder_id, documento AS document_id, {title_case_sql("estado")} AS status,
        patente AS vehicle, empresa AS company, idruta AS route_id, posicionruta AS route_position, ct AS hub,
        direccion AS address, localidad AS locality, {strip_sql("region")} AS region,
        {quoted_number("volumen")} AS volume_m3, horainicio AS start_time, horafin AS end_time,
        {iso_timestamp("fechainicioruta")} AS route_started_at, {iso_timestamp("fechapactada")} AS promised_at,
        {iso_timestamp("fechaentregareal")} AS delivered_at, {iso_timestamp("fechaestimada")} AS estimated_at,
        comentarionoentrega AS failure_comment, motivonoentrega AS failure_reason, lpn AS package_id,
        lpn_container AS container_id, {title_case_sql("commerce")} AS merchant, parentorder AS parent_order_id,
        CASE activa WHEN 'True' THEN true WHEN 'False' THEN false END AS is_active
    FROM {table}
)"""


SILVER_TRIPS = clean_trips_sql("trip_sheet", "row_id")

SILVER_RETURNS = f"""
SELECT *, {days_between("trip_at", "returned_at")} AS days_to_return
FROM (
    SELECT row_id, nro_recepcion AS receipt_id, {title_case_sql("seller")} AS seller, nro_etiqueta AS label_id,
        nro_oc AS purchase_order_id, {title_case_sql("estado_recepcion")} AS reception_status,
        {title_case_sql("observaciones")} AS reason, {title_case_sql("patente")} AS vehicle,
        {iso_timestamp("fecha_viaje")} AS trip_at, {iso_timestamp("fecha_devolucion")} AS returned_at,
        {title_case_sql("estado_devolucion")} AS return_status
    FROM return_sheet
)"""

# CTEs shared by most queries. silver_trips also includes the fact table's date key.
SILVER = f"""
WITH RECURSIVE silver_trips AS (SELECT *, promised_at::DATE AS date_key FROM ({SILVER_TRIPS})),
silver_returns AS ({SILVER_RETURNS})"""

ON_TIME = f"{count_if_sql('is_on_time = 1')} AS on_time"
UNDELIVERED = f"{count_if_sql('is_undelivered = 1')} AS undelivered"
ON_TIME_PCT = f"{round_sql('avg(is_on_time) * 100', 2)} AS on_time_pct"
UNDELIVERED_PCT = f"{round_sql('avg(is_undelivered) * 100', 2)} AS undelivered_pct"
AVG_DELAY_DAYS = f"{round_sql('avg(delay_days)', 2)} AS avg_delay_days"
VOLUME = f"{round_sql('coalesce(sum(volume_m3), 0)', 4)} AS volume_m3"
FLEET = "count(DISTINCT route_id) AS routes, count(DISTINCT vehicle) AS vehicles"

DEDUPLICATE_TRIPS = f"""
SELECT *, CASE WHEN suborder_id IS NULL OR route_id IS NULL THEN 1 ELSE count(*) OVER attempt END AS copies
FROM ({SILVER_TRIPS})
WINDOW attempt AS (PARTITION BY suborder_id, route_id)
QUALIFY suborder_id IS NULL OR route_id IS NULL OR row_id = min(row_id) OVER attempt"""

DEDUPLICATE_RETURNS = f"""
SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) AS copies FROM ({SILVER_RETURNS}) GROUP BY ALL"""

DELIVERY_KPIS = f"""{SILVER}
SELECT count(*) AS trips, {count_if_sql("status = 'Terminado'")} AS completed, {ON_TIME}, {ON_TIME_PCT},
    {UNDELIVERED_PCT}, {AVG_DELAY_DAYS}, (SELECT count(*) FROM silver_returns) AS return_count,
    {round_sql("(SELECT count(*) FROM silver_returns) / nullif(count(*), 0) * 100", 2)} AS return_rate_pct,
    {FLEET}, {VOLUME}
FROM silver_trips"""


def merchant_kpis_sql(trips: str) -> str:
    """Build SQL that computes merchant KPIs from any table of cleaned trips."""
    return f"""
SELECT merchant, count(suborder_id) AS trips, {ON_TIME}, {ON_TIME_PCT}, {AVG_DELAY_DAYS}, {UNDELIVERED},
    {UNDELIVERED_PCT}, {VOLUME}, {FLEET}
FROM {trips} WHERE merchant IS NOT NULL GROUP BY merchant"""


MERCHANT_KPIS = merchant_kpis_sql(f"({SILVER_TRIPS})")

VEHICLE_KPIS = f"""{SILVER}
SELECT vehicle, count(suborder_id) AS trips, {ON_TIME}, {ON_TIME_PCT}, {AVG_DELAY_DAYS}, {UNDELIVERED},
    coalesce(string_agg(merchant, ', ' ORDER BY row_id) FILTER (new_merchant), '') AS merchants,
    coalesce(string_agg(region, ', ' ORDER BY row_id) FILTER (new_region), '') AS regions,
    count(DISTINCT route_id) AS routes
FROM (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY vehicle, merchant) AS new_merchant,
        row_id = min(row_id) OVER (PARTITION BY vehicle, region) AS new_region
    FROM silver_trips WHERE vehicle IS NOT NULL
)
GROUP BY vehicle ORDER BY on_time_pct DESC, vehicle"""

RETURN_REASON_KPIS = f"""{SILVER}
SELECT reason, count(label_id) AS return_count, {round_sql("avg(days_to_return)", 1)} AS avg_days_to_return,
    {round_sql("count(label_id) / nullif(sum(count(label_id)) OVER (), 0) * 100", 2)} AS share_pct
FROM silver_returns WHERE reason IS NOT NULL GROUP BY reason ORDER BY return_count DESC, reason"""

CALENDAR_DIM = f"""{SILVER}
SELECT d::DATE AS date_key, year(d)::INT AS year, month(d)::INT AS month, monthname(d) AS month_name,
    day(d)::INT AS day, (isodow(d) - 1)::INT AS weekday, dayname(d) AS day_name, week(d)::INT AS iso_week,
    quarter(d)::INT AS quarter, (isodow(d) > 5)::INT AS is_weekend, strftime(d, '%Y-%m') AS year_month
FROM (SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY)) AS d FROM silver_trips)"""

TRIP_FACT = f"""{SILVER}
SELECT row_id, suborder_id, document_id, status, vehicle, merchant, route_id, route_position, hub, locality,
    region, volume_m3, promised_at, delivered_at, estimated_at, delay_days, is_on_time, is_undelivered,
    failure_reason, is_active, date_key
FROM silver_trips"""

ROUTE_DIM = f"""{SILVER}
SELECT route_id, list_sort(list_distinct(list(hub))) AS hubs, list_sort(list_distinct(list(region))) AS regions,
    list_sort(list_distinct(list(locality))) AS localities
FROM silver_trips WHERE route_id IS NOT NULL GROUP BY route_id"""

FACT_WITH_CALENDAR = (
    f"SELECT * FROM ({TRIP_FACT}) LEFT JOIN ({CALENDAR_DIM}) USING (date_key)"
)

FACT_WITH_MERCHANT_KPIS = f"""
SELECT fact.*, trips AS merchant_trips, on_time AS merchant_on_time, on_time_pct AS merchant_on_time_pct,
    avg_delay_days AS merchant_avg_delay_days, undelivered AS merchant_undelivered,
    undelivered_pct AS merchant_undelivered_pct, kpis.volume_m3 AS merchant_volume_m3,
    routes AS merchant_routes, vehicles AS merchant_vehicles
FROM ({TRIP_FACT}) fact LEFT JOIN ({MERCHANT_KPIS}) kpis ON fact.merchant = kpis.merchant"""

QUALITY_SUMMARY = f"""{SILVER}
SELECT count(*) AS trips, {round_sql("avg(is_on_time) * 100", 1)} AS on_time_pct,
    {round_sql("avg(is_undelivered) * 100", 1)} AS undelivered_pct, {VOLUME}, {FLEET},
    (SELECT count(*) FROM silver_returns) AS return_count
FROM silver_trips"""

VOLUME_VALIDATION = f"""
SELECT row_id, source_file, suborden AS suborder_id, volumen AS raw_volume
FROM trip_sheet WHERE ({quoted_number("volumen")}) IS NULL AND lower({unquote_sql("volumen")}) <> 'nan'"""

DATE_NULL_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    {count_if_sql("parsed IS NULL")} AS nulls, {count_if_sql("parsed IS NULL AND cell IS NOT NULL")} AS unreadable,
    min(parsed) AS earliest, max(parsed) AS latest
FROM (SELECT {raw_col} AS cell, {iso_timestamp(raw_col)} AS parsed FROM {source})"""
    for table, column, source, raw_col in (
        ("silver_trips", "route_started_at", "trip_sheet", "fechainicioruta"),
        ("silver_trips", "promised_at", "trip_sheet", "fechapactada"),
        ("silver_trips", "delivered_at", "trip_sheet", "fechaentregareal"),
        ("silver_trips", "estimated_at", "trip_sheet", "fechaestimada"),
        ("silver_returns", "trip_at", "return_sheet", "fecha_viaje"),
        ("silver_returns", "returned_at", "return_sheet", "fecha_devolucion"),
    )
)

DISTINCT_MERCHANTS = f"""
SELECT {title_case_sql("commerce")} AS merchant, count(DISTINCT commerce) AS spellings, count(*) AS trips,
    min(row_id) AS first_row_id
FROM trip_sheet GROUP BY merchant ORDER BY first_row_id"""

FOLD_REGION_NAMES = f"""{SILVER}
SELECT *, (sum(trips) OVER alike)::BIGINT AS folded_trips, count(*) OVER alike AS spellings
FROM (
    SELECT region, {normalize_text_sql("region")} AS folded_region, count(*) AS trips
    FROM silver_trips WHERE region IS NOT NULL GROUP BY region
)
WINDOW alike AS (PARTITION BY folded_region)"""

LAYER_RECONCILIATION = SILVER + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS source_rows, {count_if_sql(f"{key} IS NULL")} AS null_key_rows,
    {count_if_sql(f"{key} IS NOT NULL AND {id_col} IS NULL")} AS null_id_rows, count(DISTINCT {key}) AS gold_rows,
    {count_if_sql(f"{key} IS NOT NULL AND {id_col} IS NOT NULL")} AS counted_rows
FROM {source}"""
    for table, source, key, id_col in (
        ("gold_merchant_kpis", "silver_trips", "merchant", "suborder_id"),
        ("gold_vehicle_kpis", "silver_trips", "vehicle", "suborder_id"),
        ("gold_return_reason_kpis", "silver_returns", "reason", "label_id"),
    )
)

_LOST_DATES = " + ".join(
    count_if_sql(f"{raw_col} IS NOT NULL AND ({iso_timestamp(raw_col)}) IS NULL")
    for raw_col in (
        "fechainicioruta",
        "fechapactada",
        "fechaentregareal",
        "fechaestimada",
    )
)

SOURCE_FILE_QUALITY = f"""
SELECT source_file, count(*) AS trips,
    {count_if_sql("any_cell IS NULL")} AS empty_rows,
    {_LOST_DATES} AS unreadable_dates,
    {count_if_sql(f"row_id IN (SELECT row_id FROM ({VOLUME_VALIDATION}))")} AS unreadable_volumes,
    {count_if_sql("activa NOT IN ('True', 'False')")} AS unreadable_flags
FROM (SELECT *, coalesce(*COLUMNS(* EXCLUDE (row_id, source_file))) AS any_cell FROM trip_sheet)
GROUP BY source_file"""

FEED_LATENESS = f"""
SELECT ct AS hub, count(DISTINCT update_id) AS messages, count(*) - messages AS repeats,
    count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS over_an_hour,
    count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 1 DAY) AS over_a_day,
    max({minutes_between("changed_at", "received_at")}) AS max_minutes_late
FROM trip_updates GROUP BY ct"""
