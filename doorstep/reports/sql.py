"""DuckDB SQL equivalents of the dashboard queries."""

from doorstep.functions.sql import count_if_sql, round_sql, strip_sql
from doorstep.layers.sql import (
    DELIVERY_KPIS,
    MERCHANT_KPIS,
    ON_TIME,
    ON_TIME_PCT,
    SILVER,
    UNDELIVERED,
)

_SHARE = "count(*) / sum(count(*)) OVER () * 100"

KPI_CARDS = f"""{SILVER}
SELECT *, (SELECT {count_if_sql("status = 'Pendiente'")} FROM silver_trips) AS pending, trips - completed AS undelivered
FROM ({DELIVERY_KPIS})"""

STATUS_BREAKDOWN = (
    f"{SILVER} SELECT status, count(*) AS trips FROM silver_trips GROUP BY status"
)

FAILURE_REASONS = f"""{SILVER}
SELECT failure_reason, count(*) AS trips,
    (row_number() OVER (ORDER BY count(*) DESC, failure_reason))::INT AS reason_rank,
    {round_sql("count(*) / max(count(*)) OVER () * 100", 0)} AS pct_of_max
FROM silver_trips WHERE is_undelivered = 1 AND failure_reason IS NOT NULL GROUP BY failure_reason"""

TOP_FAILURE_REASON = (
    f"SELECT failure_reason, trips FROM ({FAILURE_REASONS}) WHERE reason_rank = 1"
)

TOP_RETURN_REASONS = f"""{SILVER}
SELECT (row_number() OVER (ORDER BY count(*) DESC, reason))::INT AS reason_rank, reason, count(*) AS return_count
FROM silver_returns WHERE reason IS NOT NULL GROUP BY reason QUALIFY reason_rank <= 5"""

RETURN_REASON_MIX = f"""{SILVER}
SELECT coalesce(nullif(reason, ''), 'Sin observación') AS reason, count(*) AS return_count,
    {round_sql(_SHARE, 1)} AS share_pct
FROM silver_returns GROUP BY 1"""

VEHICLE_FAILURE_RATES = f"""{SILVER}
SELECT vehicle, count(*) AS trips, {UNDELIVERED}, {round_sql("avg(is_undelivered) * 100", 0)} AS failure_pct,
    {ON_TIME_PCT},
    CASE WHEN undelivered * 4 >= trips * 3 THEN 'critical' WHEN undelivered * 4 >= trips THEN 'warn' ELSE 'ok' END
        AS band
FROM silver_trips WHERE vehicle IS NOT NULL GROUP BY vehicle"""

MERCHANT_COMPARISON = f"SELECT merchant, trips, undelivered, undelivered_pct, volume_m3 FROM ({MERCHANT_KPIS})"

MERCHANT_CONCENTRATION = f"""{SILVER}
SELECT merchant, count(*) AS trips, (row_number() OVER by_size)::INT AS merchant_rank,
    {round_sql(_SHARE, 2)} AS share_pct,
    {round_sql("sum(count(*)) OVER by_size / sum(count(*)) OVER () * 100", 2)} AS cumulative_pct
FROM silver_trips WHERE merchant IS NOT NULL GROUP BY merchant
WINDOW by_size AS (ORDER BY count(*) DESC, merchant)"""

REGION_COVERAGE = f"""{SILVER}
SELECT region, count(*) AS trips, {round_sql(_SHARE, 2)} AS share_pct
FROM silver_trips WHERE region IS NOT NULL GROUP BY region"""

COMPLETED_ON_TIME = f"""{SILVER}
SELECT count(*) AS completed, {ON_TIME}, {ON_TIME_PCT} FROM silver_trips WHERE status = 'Terminado'"""

TRIP_DETAIL_SAMPLE = f"""{SILVER}
SELECT row_id,
    CASE WHEN length(document_id) > 7 THEN left(document_id, 4) || '…' || right(document_id, 3) ELSE document_id END
        AS document,
    status, vehicle, merchant, locality, region,
    CASE is_on_time WHEN 1 THEN 'Sí' ELSE 'No' END AS on_time,
    CASE is_undelivered WHEN 1 THEN 'Sí' ELSE 'No' END AS undelivered,
    CASE WHEN {strip_sql("failure_reason")} <> '' THEN failure_reason ELSE '—' END AS reason
FROM silver_trips QUALIFY row_number() OVER (ORDER BY row_id) <= 5"""

REPORT_SCOPE = f"""{SILVER}
SELECT coalesce(string_agg(DISTINCT merchant, ' + ' ORDER BY merchant), '') AS merchants,
    coalesce(string_agg(DISTINCT region, ' / ' ORDER BY region), '') AS regions,
    count(DISTINCT merchant) AS merchant_count, max(date_key) AS as_of
FROM silver_trips"""
