"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from doorstep.functions.sql import count_if_sql, round_sql
from doorstep.incremental.sql import SILVER_UPDATES
from doorstep.layers.sql import SILVER

_OUTCOMES = (
    f"(SELECT * FROM ({SILVER_UPDATES}) WHERE status IN ('Terminado', 'Pendiente'))"
)
_COMPLETED = count_if_sql("status = 'Terminado'") + " AS completed"
_FAILED = count_if_sql("status = 'Pendiente'") + " AS failed"

STREAM_SILVER_UPDATES = SILVER_UPDATES

STREAM_HOURLY_KPIS = f"""
SELECT hub, date_trunc('hour', changed_at) AS hour_start, {_COMPLETED}, {_FAILED},
    {count_if_sql("is_undelivered = 0 AND is_on_time = 1")} AS on_time, failed / count(*) * 100 AS failure_pct,
    {round_sql("coalesce(sum(volume_m3) FILTER (is_undelivered = 0), 0)", 4)} AS delivered_m3
FROM {_OUTCOMES} GROUP BY 1, 2"""

STREAM_ROUTE_PROGRESS = f"""
SELECT route_id, count(*) AS suborders, {_COMPLETED}, {_FAILED}, suborders - completed - failed AS remaining,
    max(changed_at) AS last_changed_at
FROM (
    SELECT * FROM ({SILVER_UPDATES}) WHERE route_id IS NOT NULL AND suborder_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY route_id, suborder_id ORDER BY changed_at DESC, update_id DESC) = 1
)
GROUP BY route_id"""

STREAM_FAILURE_ALERTS = f"""
SELECT vehicle, time_bucket(INTERVAL 15 MINUTE, changed_at) - to_minutes(back) AS period_start,
    count(*) AS outcomes, {_FAILED}
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {_OUTCOMES}) WHERE vehicle IS NOT NULL
GROUP BY 1, 2 HAVING failed >= 3 AND failed * 2 >= outcomes"""

STREAM_VEHICLE_SHIFTS = f"""
WITH gaps AS (
    SELECT *,
        changed_at > lag(changed_at) OVER (PARTITION BY vehicle ORDER BY changed_at) + INTERVAL 60 MINUTE AS begins
    FROM {_OUTCOMES} WHERE vehicle IS NOT NULL
)
SELECT vehicle, min(changed_at) AS shift_start, max(changed_at) AS shift_end, count(*) AS outcomes, {_FAILED}
FROM (SELECT *, {count_if_sql("begins")} OVER (PARTITION BY vehicle ORDER BY changed_at) AS shift_no FROM gaps)
GROUP BY vehicle, shift_no"""

STREAM_RETURN_MATCHES = f"""{SILVER}
SELECT r.row_id AS return_row_id, t.row_id AS trip_row_id, package_id, route_id, status, reason,
    (returned_at::DATE - route_started_at::DATE)::INT AS days_between
FROM silver_returns r JOIN silver_trips t ON label_id = package_id
WHERE days_between BETWEEN 0 AND 30"""
