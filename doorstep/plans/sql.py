"""DuckDB SQL equivalents of the batch job results. Jobs that parse files have no SQL equivalent."""

from doorstep.functions.sql import normalize_text_sql, strip_sql
from doorstep.layers import sql as layers
from doorstep.reports import sql as reports

_GOLD_TABLES = "delivery_kpis merchant_kpis vehicle_kpis return_reason_kpis calendar_dim trip_fact".split()
_HEADLINE_METRICS = "on_time_pct undelivered_pct avg_delay_days return_rate_pct routes vehicles volume_m3".split()
_PANELS = """kpi_cards status_breakdown failure_reasons top_failure_reason return_reason_mix vehicle_failure_rates
    merchant_comparison merchant_concentration region_coverage completed_on_time trip_detail_sample
    report_scope""".split()
_FACT_TEXT_COLUMNS = """suborder_id document_id status vehicle merchant route_id route_position hub locality region
    failure_reason""".split()


def _issue_if_blank(column: str, issue: str) -> str:
    return f"CASE WHEN coalesce({strip_sql(column)}, '') = '' THEN '{issue}' END"


REFINE_SILVER = layers.QUALITY_SUMMARY

PUBLISH_GOLD = " UNION ALL ".join(
    f"""SELECT 'gold_{name}' AS table_name, count(*) AS row_count, count(*) AS exported_rows
    FROM ({getattr(layers, name.upper())})"""
    for name in _GOLD_TABLES
)

EXPORT_GOLD_CSV = f"""
SELECT * EXCLUDE (row_id) REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _FACT_TEXT_COLUMNS)})
FROM ({layers.TRIP_FACT})"""

HEADLINE_KPIS = f"WITH kpis AS ({layers.DELIVERY_KPIS}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS metric, {name}::DOUBLE AS value FROM kpis"
    for name in _HEADLINE_METRICS
)

REFRESH_DASHBOARD = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({getattr(reports, name.upper())})"
    for name in _PANELS
)

PRE_DISPATCH_VALIDATION = f"""{layers.SILVER}
SELECT row_id, suborder_id, route_id, hub, list_filter([
    {_issue_if_blank("suborder_id", "no_suborder")}, {_issue_if_blank("package_id", "no_package")},
    {_issue_if_blank("route_id", "no_route")}, {_issue_if_blank("vehicle", "no_vehicle")}, {_issue_if_blank("address", "no_address")},
    CASE WHEN volume_m3 IS NULL OR volume_m3 <= 0 THEN 'bad_volume' END,
    CASE WHEN promised_at IS NULL THEN 'no_promised_date' END,
    CASE WHEN package_id IS NOT NULL AND route_id IS NOT NULL
        AND row_id > min(row_id) OVER (PARTITION BY package_id, route_id) THEN 'listed_twice' END
], lambda issue: issue IS NOT NULL) AS issues
FROM silver_trips QUALIFY len(issues) > 0"""

PUBLISH_CONFORMED_STAR = f"""
SELECT route_id, list_sort(list_distinct(list(hub))) AS hubs,
    list_sort(list_distinct(list({normalize_text_sql("region")}))) AS regions,
    list_sort(list_distinct(list(locality))) AS localities,
    count(*) AS trips, sum(is_on_time)::BIGINT AS on_time, sum(is_undelivered)::BIGINT AS undelivered
FROM ({layers.DEDUPLICATE_TRIPS}) WHERE route_id IS NOT NULL GROUP BY route_id"""
