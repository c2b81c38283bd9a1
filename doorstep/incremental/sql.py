"""DuckDB reference queries for the state of the incremental jobs after all input is processed."""

from doorstep.layers.sql import (
    ON_TIME,
    SILVER,
    SILVER_TRIPS,
    UNDELIVERED,
    clean_trips_sql,
    merchant_kpis_sql,
)

SILVER_UPDATES = clean_trips_sql(
    "(SELECT DISTINCT * FROM trip_updates)", "update_id, changed_at, received_at"
)

INCREMENTAL_FACT_LOAD = f"""{SILVER}
SELECT date_key, count(*) AS trips, {ON_TIME}, {UNDELIVERED}, count(DISTINCT source_file) AS files
FROM silver_trips JOIN trip_sheet USING (row_id) GROUP BY date_key"""

UPSERT_TRIP_UPDATES = f"""
SELECT * EXCLUDE (row_id, received_at),
    CASE
        WHEN count(update_id) OVER suborder = 0 THEN 'kept'
        WHEN count(row_id) OVER suborder = 0 THEN 'inserted'
        ELSE 'updated'
    END AS origin
FROM (SELECT * FROM ({SILVER_TRIPS}) UNION ALL BY NAME SELECT * FROM ({SILVER_UPDATES}))
WHERE suborder_id IS NOT NULL
WINDOW suborder AS (PARTITION BY suborder_id)
QUALIFY row_number() OVER (suborder ORDER BY changed_at DESC NULLS LAST, update_id DESC, row_id DESC) = 1"""

INCREMENTAL_MERCHANT_KPIS = merchant_kpis_sql(f"({UPSERT_TRIP_UPDATES})")

TRIP_STATUS_HISTORY = f"""
WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
        OR route_id IS DISTINCT FROM lag(route_id) OVER w AS begins
    FROM ({SILVER_UPDATES}) WHERE suborder_id IS NOT NULL
    WINDOW w AS (PARTITION BY suborder_id ORDER BY changed_at, update_id)
),
numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY suborder_id ORDER BY changed_at, update_id))::INT AS period_no
    FROM marked
)
SELECT suborder_id, period_no, status, route_id, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY suborder_id ORDER BY period_no) AS valid_to, count(*) AS updates
FROM numbered GROUP BY suborder_id, period_no, status, route_id"""
