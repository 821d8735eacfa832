"""DuckDB reference queries for the jobs in :mod:`patchscout.plans.requests`."""

from patchscout.plans.shared_sql import (
    FULL_SIZE_SCORES,
    IMAGE_GRAYS,
    in_region,
    is_valid,
)

_REQUESTS = "(SELECT DISTINCT * FROM search_requests)"
_VALID_IMAGES = f"(SELECT image_id FROM images WHERE {is_valid()})"
_VALID_TEMPLATES = f"(SELECT template_id FROM templates WHERE {is_valid()})"

REQUEST_STATUSES = f"""
    WITH filled AS (
        SELECT * REPLACE (
            coalesce(levels, 2) AS levels, coalesce(success_rate, 70) AS success_rate,
            coalesce(rotations, [0]) AS rotations,
            (100 * coalesce(scale_min, 1))::INT AS scale_min, (100 * coalesce(scale_max, 1))::INT AS scale_max,
            (100 * coalesce(scale_step, 0.5))::INT AS scale_step)
        FROM {_REQUESTS}),
    classified AS (
        SELECT *, CASE
            WHEN levels < 1 THEN 'bad_levels'
            WHEN success_rate NOT BETWEEN 0 AND 100 THEN 'bad_rate'
            WHEN len([a FOR a IN rotations IF a IN (0, 90, 180, 270)]) < greatest(len(rotations), 1) THEN 'bad_rotation'
            WHEN scale_min <= 0 OR scale_step <= 0 OR scale_max < scale_min THEN 'bad_scale'
            WHEN (image_id IN {_VALID_IMAGES}) IS NOT TRUE THEN 'no_image'
            WHEN (template_id IN {_VALID_TEMPLATES}) IS NOT TRUE THEN 'no_template'
            ELSE 'ok' END AS status
        FROM filled)
    SELECT request_id, status, CASE WHEN status = 'ok' THEN
        len(list_distinct(rotations)) * ((scale_max - scale_min) // scale_step + 1) END AS variant_count
    FROM classified"""

CROPPED_REGIONS = f"""
    SELECT request_id, image_id, x, y, lum3 / 3 AS color
    FROM {_REQUESTS} JOIN {IMAGE_GRAYS} USING (image_id) WHERE {in_region()}"""

REGION_SCORES = f"""
    SELECT request_id, x, y, coef
    FROM {_REQUESTS} JOIN {FULL_SIZE_SCORES} USING (image_id, template_id) WHERE {in_region()}"""
