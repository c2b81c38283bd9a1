"""DuckDB reference queries for the exact analyses. Approximate and sampled analyses have no reference query."""

from doorstep.functions.sql import (
    count_if_sql,
    normalize_text_sql,
    minutes_between,
    round_sql,
    strip_sql,
    title_case_sql,
)
from doorstep.layers.sql import ON_TIME, SILVER, UNDELIVERED, VOLUME

_ATTEMPT = "status IN ('Terminado', 'Pendiente')"
_COMPLETED = "status = 'Terminado'"
_FAILED = "status = 'Pendiente'"
_CAUSE = f"nullif({title_case_sql('failure_reason')}, '')"
_CALENDAR = """calendar AS (
    SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE AS day FROM silver_trips
)"""

KPI_CUBE = f"""{SILVER}
SELECT grouping(merchant, region, year_month)::INT AS grouping_level, merchant, region, year_month,
    count(*) AS trips, {ON_TIME}, {UNDELIVERED}, avg(delay_days) AS avg_delay_days, {VOLUME},
    count(DISTINCT route_id) AS routes
FROM (SELECT *, strftime(date_key, '%Y-%m') AS year_month FROM silver_trips)
GROUP BY CUBE (merchant, region, year_month) HAVING count(*) > 0"""

WEEKLY_SERVICE_TREND = f"""{SILVER},
weeks AS (
    SELECT hub, date_trunc('week', date_key)::DATE AS week_start, week(date_key)::INT AS iso_week,
        count(*) AS trips, avg(is_on_time) * 100 AS on_time_pct, avg(is_undelivered) * 100 AS undelivered_pct
    FROM silver_trips WHERE hub IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL
)
SELECT w.*, p.trips AS previous_trips, p.on_time_pct AS previous_on_time_pct,
    p.undelivered_pct AS previous_undelivered_pct
FROM weeks w LEFT JOIN weeks p ON p.hub = w.hub AND p.week_start = w.week_start - 7"""

ROLLING_MERCHANT_SERVICE = f"""{SILVER}, {_CALENDAR}
SELECT merchant, day AS date_key, {count_if_sql("t.date_key = day")} AS trips, count(*) AS trips_7d,
    avg(is_on_time) * 100 AS on_time_pct_7d, avg(is_undelivered) * 100 AS undelivered_pct_7d,
    count(DISTINCT vehicle) AS vehicles_7d
FROM silver_trips t JOIN calendar ON t.date_key BETWEEN day - 6 AND day
WHERE merchant IS NOT NULL GROUP BY merchant, day"""

DAILY_OVERDUE_BACKLOG = f"""{SILVER}, {_CALENDAR},
suborders AS (
    SELECT first(hub ORDER BY row_id) AS hub, min(date_key) AS due,
        CASE WHEN bool_or({_COMPLETED}) THEN min(delivered_at::DATE) FILTER ({_COMPLETED}) ELSE DATE '9999-01-01' END
            AS closed
    FROM silver_trips WHERE suborder_id IS NOT NULL GROUP BY suborder_id
)
SELECT hub, day AS date_key, count(*) AS overdue, {count_if_sql("day = due")} AS newly_overdue,
    avg(day - due) AS avg_age_days
FROM suborders JOIN calendar ON day >= due AND day < closed GROUP BY hub, day"""

FIRST_ATTEMPT_SUCCESS = f"""{SILVER},
taken AS (
    SELECT *, first(merchant) OVER (PARTITION BY suborder_id ORDER BY row_id) AS owner
    FROM silver_trips WHERE {_ATTEMPT} AND suborder_id IS NOT NULL AND route_id IS NOT NULL
),
attempts AS (
    SELECT owner, suborder_id, route_id, bool_or({_COMPLETED}) AS succeeded, min(route_started_at) AS started
    FROM taken GROUP BY ALL
),
per_suborder AS (
    SELECT owner, first(succeeded ORDER BY started NULLS LAST, route_id) AS at_once, bool_or(succeeded) AS ever,
        count(*) AS n
    FROM attempts GROUP BY owner, suborder_id
)
SELECT owner AS merchant, count(*) AS suborders, {count_if_sql("at_once")} AS first_time, {count_if_sql("ever")} AS delivered,
    first_time / suborders * 100 AS first_time_pct, avg(n) AS avg_attempts, max(n) AS max_attempts
FROM per_suborder GROUP BY owner"""

ORDER_FULFILMENT = f"""{SILVER}
SELECT parent_order_id, count(DISTINCT suborder_id) AS suborders,
    count(DISTINCT suborder_id) FILTER ({_COMPLETED}) AS delivered,
    count(DISTINCT suborder_id) FILTER ({_COMPLETED} AND is_on_time = 1) AS on_time,
    count(DISTINCT route_id) AS routes, delivered = suborders AS in_full, on_time = suborders AS on_time_in_full,
    max(delivered_at) FILTER ({_COMPLETED}) AS last_delivered_at
FROM silver_trips WHERE parent_order_id IS NOT NULL AND suborder_id IS NOT NULL GROUP BY parent_order_id"""

_CLOCK = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

DELIVERY_SLOT_COMPLIANCE = f"""{SILVER},
visits AS (
    SELECT hub, delivered_at::TIME AS arrived, try_cast(start_time AS TIME) AS opens,
        try_cast(end_time AS TIME) AS closes
    FROM silver_trips
    WHERE {_COMPLETED} AND hub IS NOT NULL AND delivered_at IS NOT NULL AND start_time <= end_time
        AND regexp_full_match(start_time, '{_CLOCK}') AND regexp_full_match(end_time, '{_CLOCK}')
)
SELECT hub, count(*) AS trips, {count_if_sql("arrived < opens")} AS early,
    {count_if_sql("arrived BETWEEN opens AND closes")} AS in_slot, {count_if_sql("arrived > closes")} AS late,
    in_slot / trips * 100 AS in_slot_pct,
    avg({minutes_between("closes", "arrived")}) FILTER (arrived > closes) AS avg_minutes_late
FROM visits GROUP BY hub"""

ARRIVAL_ESTIMATE_ACCURACY = f"""{SILVER}
SELECT hub, company, count(*) AS trips, avg(abs(error)) AS mean_abs_error,
    list(error ORDER BY error)[(count(*) + 1) // 2] AS median_error,
    list(abs(error) ORDER BY abs(error))[(count(*) * 9 + 9) // 10] AS p90_abs_error,
    {count_if_sql("abs(error) <= 30")} / count(*) * 100 AS within_30_pct
FROM (SELECT *, {minutes_between("estimated_at", "delivered_at")} AS error FROM silver_trips)
WHERE {_COMPLETED} AND error IS NOT NULL GROUP BY hub, company"""

ROUTE_SCORECARD = rf"""{SILVER},
visits AS (
    SELECT route_id, try_cast(route_position AS INT) AS stop, min(delivered_at) AS visited
    FROM silver_trips WHERE regexp_full_match(route_position, '\d{{1,9}}') GROUP BY ALL
),
early AS (
    SELECT route_id FROM visits WHERE visited IS NOT NULL
    QUALIFY visited < lag(visited) OVER (PARTITION BY route_id ORDER BY stop)
)
SELECT route_id, count(*) AS trips, {UNDELIVERED}, {VOLUME}, min(route_started_at) AS started_at,
    max(delivered_at) AS finished_at, {minutes_between("started_at", "finished_at")} AS duration_minutes,
    (SELECT count(*) FROM visits WHERE visits.route_id = t.route_id) AS stops,
    (SELECT count(*) FROM early WHERE early.route_id = t.route_id) AS out_of_turn
FROM silver_trips t WHERE route_id IS NOT NULL GROUP BY route_id"""

VEHICLE_DAILY_LOAD = f"""{SILVER}
SELECT *, count(*) OVER hub_day AS hub_vehicles, volume_m3 / avg(volume_m3) OVER hub_day AS load_ratio
FROM (
    SELECT hub, route_started_at::DATE AS route_day, vehicle, count(*) AS trips,
        count(DISTINCT route_id) AS routes, sum(t.volume_m3) AS volume_m3
    FROM silver_trips t
    WHERE hub IS NOT NULL AND vehicle IS NOT NULL AND route_started_at IS NOT NULL AND t.volume_m3 > 0
    GROUP BY ALL
)
WINDOW hub_day AS (PARTITION BY hub, route_day)"""


def _factor_update_cte(
    cte_name: str, group_key: str, factors_cte: str, join_key: str
) -> str:
    return f"""{cte_name} AS MATERIALIZED (
    SELECT {group_key}, count(*) AS attempts, {count_if_sql("failure")} AS failed,
        sum(f.failure_factor) * any_value(rate) AS expected_failed,
        ({count_if_sql("failure")} + 5) / (sum(f.failure_factor) * any_value(rate) + 5) AS failure_factor
    FROM tried JOIN {factors_cte} f USING ({join_key}) GROUP BY {group_key}
)"""


_ALTERNATING_FITS = ", ".join(
    _factor_update_cte(f"vehicles_{n}", "vehicle", f"localities_{n - 1}", "locality")
    + ", "
    + _factor_update_cte(f"localities_{n}", "locality", f"vehicles_{n}", "vehicle")
    for n in range(1, 11)
)

ADJUSTED_VEHICLE_FAILURE = f"""{SILVER},
tried AS MATERIALIZED (
    SELECT vehicle, locality, {_FAILED} AS failure, avg(({_FAILED})::INT) OVER () AS rate
    FROM silver_trips WHERE {_ATTEMPT} AND vehicle IS NOT NULL AND locality IS NOT NULL
),
localities_0 AS (SELECT DISTINCT locality, 1::DOUBLE AS failure_factor FROM tried), {_ALTERNATING_FITS}
SELECT * FROM vehicles_10"""

FAILURE_STAGE_SPLIT = f"""{SILVER}
SELECT *, trips / sum(trips) OVER (PARTITION BY year_month) * 100 AS share_pct
FROM (
    SELECT strftime(date_key, '%Y-%m') AS year_month,
        CASE
            WHEN reason IN ('bulto quedó en andén', 'embalaje abierto') THEN 'warehouse'
            WHEN reason IN ('jornada agotada', 'avería del móvil') THEN 'transport'
            WHEN reason IN ('nadie atiende el timbre', 'numeración inexistente', 'receptor no acepta',
                'acceso cerrado') THEN 'destination'
            WHEN reason <> '' THEN 'other'
            ELSE 'unstated'
        END AS stage,
        count(*) AS trips
    FROM (SELECT *, lower({strip_sql("failure_reason")}) AS reason FROM silver_trips)
    WHERE is_undelivered = 1 GROUP BY ALL
)"""

HUB_FAILURE_PARETO = f"""{SILVER}
SELECT *, (row_number() OVER ranked)::INT AS cause_rank,
    trips / sum(trips) OVER (PARTITION BY hub) * 100 AS share_pct,
    sum(trips) OVER ranked / sum(trips) OVER (PARTITION BY hub) * 100 AS cumulative_pct,
    sum(trips) OVER (PARTITION BY cause) / sum(trips) OVER () * 100 AS network_share_pct
FROM (
    SELECT hub, {_CAUSE} AS cause, count(*) AS trips
    FROM silver_trips WHERE is_undelivered = 1 AND hub IS NOT NULL GROUP BY 1, 2
)
WHERE cause IS NOT NULL
WINDOW ranked AS (PARTITION BY hub ORDER BY trips DESC, cause)"""

HUB_FAILURE_SPIKES = f"""{SILVER},
days AS (
    SELECT hub, route_started_at::DATE AS route_day, count(*) AS attempts, {count_if_sql(_FAILED)} AS failed
    FROM silver_trips WHERE {_ATTEMPT} AND hub IS NOT NULL AND route_started_at IS NOT NULL GROUP BY ALL
)
SELECT *, (failed / attempts) / (nullif(baseline_failed, 0) / baseline_attempts) AS rate_ratio,
    attempts >= 20 AND baseline_failed > 0 AND failed * baseline_attempts >= 2 * baseline_failed * attempts AS is_spike
FROM (
    SELECT d.*, coalesce(sum(b.attempts), 0)::BIGINT AS baseline_attempts,
        coalesce(sum(b.failed), 0)::BIGINT AS baseline_failed
    FROM days d LEFT JOIN days b ON b.hub = d.hub AND d.route_day - b.route_day BETWEEN 1 AND 28 GROUP BY ALL
)"""

FAILURE_PATTERNS = f"""{SILVER},
tried AS (
    SELECT *, count(*) OVER () AS n, {count_if_sql(_FAILED)} OVER () AS n_failed FROM silver_trips WHERE {_ATTEMPT}
),
patterns AS (
    SELECT company, hub, locality, merchant, count(*) AS attempts, {count_if_sql(_FAILED)} AS failed,
        max(n) AS n, max(n_failed) AS n_failed, 4 - bit_count(grouping(company, hub, locality, merchant)) AS columns_set
    FROM tried GROUP BY CUBE (company, hub, locality, merchant)
)
SELECT company, hub, locality, merchant, attempts, failed, (failed / attempts) / (n_failed / n) AS lift
FROM patterns
WHERE columns_set BETWEEN 1 AND 3 AND list_count([company, hub, locality, merchant]) = columns_set
    AND attempts >= 20 AND attempts * 500 >= n AND n_failed > 0 AND failed * n * 4 >= attempts * n_failed * 5"""

REPEAT_FAILURE_ADDRESSES = f"""{SILVER},
tried AS (
    SELECT *, lower({normalize_text_sql("locality")}) AS locality_key, lower({normalize_text_sql("address")}) AS address_key, {_CAUSE} AS cause
    FROM silver_trips WHERE {_ATTEMPT} AND route_id IS NOT NULL
),
causes AS (
    SELECT locality_key, address_key, cause AS top_cause
    FROM tried WHERE {_FAILED} AND cause IS NOT NULL GROUP BY locality_key, address_key, cause
    QUALIFY row_number() OVER (PARTITION BY locality_key, address_key ORDER BY count(DISTINCT route_id) DESC, cause) = 1
),
addresses AS (
    SELECT locality_key, address_key, count(DISTINCT route_id) AS visits,
        count(DISTINCT route_id) FILTER ({_FAILED}) AS failed_visits,
        max(route_started_at) FILTER ({_FAILED}) AS last_failed_at
    FROM tried WHERE locality_key <> '' AND address_key <> '' GROUP BY ALL HAVING failed_visits >= 3
)
SELECT * FROM addresses LEFT JOIN causes USING (locality_key, address_key)"""

RETURNS_TRACED_TO_TRIPS = f"""{SILVER}
SELECT r.row_id, label_id, reason, t.row_id AS trip_row_id, route_id, hub, status, failure_reason,
    upper({strip_sql("r.vehicle")}) = upper({strip_sql("t.vehicle")}) AS same_vehicle
FROM silver_returns r
LEFT JOIN silver_trips t ON package_id = label_id AND route_started_at::DATE <= returned_at::DATE
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY route_started_at DESC, t.row_id DESC) = 1"""

VEHICLE_RETURN_RATES = f"""{SILVER},
sent AS (SELECT upper({strip_sql("vehicle")}) AS plate, count(*) AS n, {UNDELIVERED} FROM silver_trips GROUP BY 1),
back AS (
    SELECT upper({strip_sql("vehicle")}) AS plate, count(*) AS n, avg(days_to_return) AS mean_days
    FROM silver_returns GROUP BY 1
)
SELECT plate, coalesce(sent.n, 0) AS trips, coalesce(sent.undelivered, 0) AS undelivered,
    coalesce(back.n, 0) AS return_count, {round_sql("coalesce(back.n, 0) / sent.n * 100", 2)} AS return_rate_pct,
    {round_sql("mean_days", 1)} AS avg_days_to_return
FROM sent FULL JOIN back USING (plate) WHERE plate <> ''"""

MERCHANT_RETURN_COHORTS = f"""{SILVER},
dispatched AS (
    SELECT package_id, merchant, route_started_at::DATE AS day
    FROM silver_trips WHERE package_id IS NOT NULL AND route_started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY route_started_at, row_id) = 1
)
SELECT merchant, date_trunc('week', day)::DATE AS week_start, count(DISTINCT package_id) AS packages,
    count(DISTINCT package_id) FILTER (returned_at::DATE - day BETWEEN 0 AND 7) AS returned_7d,
    count(DISTINCT package_id) FILTER (returned_at::DATE - day BETWEEN 0 AND 14) AS returned_14d,
    count(DISTINCT package_id) FILTER (returned_at::DATE - day BETWEEN 0 AND 30) AS returned_30d,
    returned_30d / packages * 100 AS return_pct_30d
FROM dispatched LEFT JOIN silver_returns ON label_id = package_id GROUP BY 1, 2"""

# DuckDB computes Levenshtein distance on bytes, so this is only accurate for names that normalize to ASCII.
SELLER_MERCHANT_MATCHING = f"""{SILVER},
sellers AS (
    SELECT seller, count(*) AS return_count, lower({normalize_text_sql("seller")}) AS name
    FROM silver_returns WHERE seller <> '' GROUP BY seller
),
merchants AS (
    SELECT merchant, count(*) AS trips, lower({normalize_text_sql("merchant")}) AS name
    FROM silver_trips WHERE merchant <> '' GROUP BY merchant
)
SELECT seller, return_count, merchant, levenshtein(s.name, m.name)::INT AS distance
FROM sellers s LEFT JOIN merchants m ON levenshtein(s.name, m.name) <= 2
QUALIFY row_number() OVER (PARTITION BY seller ORDER BY distance, trips DESC, merchant) = 1"""

DELIVERY_ZONES = f"""{SILVER},
visits AS (SELECT DISTINCT route_id, locality FROM silver_trips WHERE route_id IS NOT NULL AND locality IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY locality) AS routes FROM visits),
links AS (
    SELECT a.locality AS a, b.locality AS b FROM sized a JOIN sized b USING (route_id)
    GROUP BY a.locality, b.locality, a.routes, b.routes
    HAVING count(*) >= 2 AND count(*) * 4 >= a.routes + b.routes - count(*)
),
reach(locality, routes, other) AS (
    SELECT locality, routes, locality FROM sized UNION SELECT locality, routes, b FROM reach JOIN links ON a = other
)
SELECT locality, min(other) AS zone, count(*) AS zone_size, routes FROM reach GROUP BY locality, routes"""

LINKED_CONSIGNMENTS = f"""{SILVER},
carried AS (SELECT container_id, parent_order_id, status FROM silver_trips WHERE container_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.container_id AS a, b.container_id AS b FROM carried a JOIN carried b USING (parent_order_id)
),
reach(container_id, origin) AS (
    SELECT container_id, container_id FROM carried WHERE container_id NOT IN (SELECT b FROM links WHERE a < b)
    UNION SELECT b, origin FROM reach JOIN links ON a = container_id AND b > origin
),
labels AS (SELECT container_id, min(origin) AS consignment_id FROM reach GROUP BY container_id),
consignments AS (
    SELECT consignment_id, count(DISTINCT container_id) AS containers, count(DISTINCT parent_order_id) AS order_count,
        count(DISTINCT parent_order_id) FILTER ({_FAILED}) AS failed_orders
    FROM carried JOIN labels USING (container_id) GROUP BY consignment_id
)
SELECT * FROM labels JOIN consignments USING (consignment_id)"""

RETRY_OUTCOMES = f"""{SILVER},
attempts AS (
    SELECT suborder_id, route_id, min(route_started_at) AS started, bool_or({_COMPLETED}) AS succeeded,
        any_value({_CAUSE} ORDER BY row_id) AS cause
    FROM silver_trips
    WHERE {_ATTEMPT} AND suborder_id IS NOT NULL AND route_id IS NOT NULL AND route_started_at IS NOT NULL
    GROUP BY ALL
),
chained AS (
    SELECT *, lead(started) OVER w AS next_started, lead(succeeded) OVER w AS next_succeeded
    FROM attempts WINDOW w AS (PARTITION BY suborder_id ORDER BY started, route_id)
)
SELECT cause, count(*) AS failed_attempts, count(next_started) AS retried, {count_if_sql("next_succeeded")} AS recovered,
    recovered / nullif(retried, 0) * 100 AS recovery_pct,
    avg({minutes_between("started", "next_started")} / 60) AS avg_hours_to_retry
FROM chained WHERE NOT succeeded GROUP BY cause"""

HUB_MERCHANT_DEPENDENCE = f"""{SILVER},
counts AS (
    SELECT hub, strftime(date_key, '%Y-%m') AS year_month, merchant, count(*) AS n
    FROM silver_trips WHERE hub IS NOT NULL AND merchant IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL
)
SELECT hub, year_month, sum(n)::BIGINT AS trips, count(*) AS merchants,
    first(merchant ORDER BY n DESC, merchant) AS top_merchant, max(share) * 100 AS top_share_pct,
    1 / sum(share * share) AS effective_merchants
FROM (SELECT *, n / sum(n) OVER (PARTITION BY hub, year_month) AS share FROM counts) GROUP BY hub, year_month"""

_LEG = "abs(x_m - lag(x_m) OVER tour) + abs(y_m - lag(y_m) OVER tour)"

FAILED_VISIT_MILEAGE = f"""{SILVER},
points AS (
    SELECT lower({normalize_text_sql("locality")}) AS locality_key, lower({normalize_text_sql("address")}) AS address_key,
        x_m::BIGINT AS x_m, y_m::BIGINT AS y_m
    FROM address_points WHERE x_m IS NOT NULL AND y_m IS NOT NULL AND locality_key <> '' AND address_key <> ''
    QUALIFY row_number() OVER (PARTITION BY locality_key, address_key ORDER BY point_id) = 1
),
stops AS (
    SELECT route_id, route_position::INT AS stop_no, arg_min(x_m, row_id) AS x_m, arg_min(y_m, row_id) AS y_m,
        min(delivered_at) FILTER ({_ATTEMPT}) AS visited_at,
        visited_at IS NOT NULL AND {count_if_sql(_COMPLETED)} = 0 AS failed
    FROM silver_trips
    JOIN points ON locality_key = lower({normalize_text_sql("locality")}) AND address_key = lower({normalize_text_sql("address")})
    WHERE route_id IS NOT NULL AND regexp_full_match(route_position, '[0-9]{{1,9}}') GROUP BY route_id, stop_no
),
legs AS (
    SELECT route_id, visited_at, failed, {_LEG} AS planned
    FROM stops WINDOW tour AS (PARTITION BY route_id ORDER BY stop_no)
    UNION ALL BY NAME
    SELECT route_id, {_LEG} AS driven FROM stops WHERE visited_at IS NOT NULL
    WINDOW tour AS (PARTITION BY route_id ORDER BY visited_at, stop_no)
    UNION ALL BY NAME
    SELECT route_id, {_LEG} AS useful FROM stops WHERE visited_at IS NOT NULL AND NOT failed
    WINDOW tour AS (PARTITION BY route_id ORDER BY visited_at, stop_no)
)
SELECT route_id, count(failed) AS stops, count(visited_at) AS visited_stops, {count_if_sql("failed")} AS failed_stops,
    coalesce(sum(planned), 0)::BIGINT AS planned_m, coalesce(sum(driven), 0)::BIGINT AS driven_m,
    driven_m - coalesce(sum(useful), 0)::BIGINT AS detour_m
FROM legs GROUP BY route_id"""

OPEN_RETURN_AGEING = f"""{SILVER},
packages AS (
    SELECT *, (SELECT max(returned_at)::DATE FROM silver_returns) - returned_at::DATE AS age
    FROM silver_returns WHERE label_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY returned_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT seller, reception_status, count(*) AS packages, {count_if_sql("age IS NULL")} AS undated,
    {count_if_sql("age > 7")} AS over_7d, {count_if_sql("age > 30")} AS over_30d, avg(age) AS avg_age_days,
    max(age)::INT AS max_age_days
FROM packages WHERE coalesce(return_status, '') NOT IN ('Devuelto A Vendedor', 'Dado De Baja') GROUP BY ALL"""
