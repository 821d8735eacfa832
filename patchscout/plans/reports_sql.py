"""DuckDB reference queries for the jobs in :mod:`patchscout.plans.reports`."""

from patchscout.plans.shared_sql import ACCEPTED_REPORTS

MERGED_REPORTS = f"""
    SELECT image_id, template_id, rotation, x, y, template_width, template_height, coefficient, count(*) AS report_count
    FROM {ACCEPTED_REPORTS} GROUP BY ALL"""

SUGGESTED_REGIONS = f"""
    SELECT camera_id, template_id, n AS report_count,
        xs[(n + 19) // 20] AS x_min, xs[(19 * n + 19) // 20] + 1 AS x_max,
        ys[(n + 19) // 20] AS y_min, ys[(19 * n + 19) // 20] + 1 AS y_max
    FROM (
        SELECT camera_id, template_id, count(*) AS n, list_sort(list(x::BIGINT)) AS xs, list_sort(list(y::BIGINT)) AS ys
        FROM {ACCEPTED_REPORTS} WHERE camera_id IS NOT NULL GROUP BY ALL)"""
