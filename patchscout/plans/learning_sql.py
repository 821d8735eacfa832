"""DuckDB reference queries for the jobs in :mod:`patchscout.plans.learning`."""

from patchscout.plans.shared_sql import COEF, IMAGE_GRAYS, TEMPLATE_GRAYS, WINDOW_SUMS

_REVIEWS = "(SELECT DISTINCT * FROM reviews)"
_CONFIRMED = f"""(
    SELECT image_id, template_id, x, y FROM {_REVIEWS} GROUP BY ALL
    HAVING count(*) FILTER (is_match) > count(*) FILTER (NOT is_match))"""


def _join_window_pixels(placements: str) -> str:
    """Build SQL joining in-bounds placements ``p`` to each template pixel ``t`` and its aligned image pixel ``i``."""
    return f"""{placements} p JOIN {TEMPLATE_GRAYS} t USING (template_id)
        JOIN {IMAGE_GRAYS} i ON i.image_id = p.image_id AND i.x = p.x::BIGINT + t.x AND i.y = p.y::BIGINT + t.y
        WHERE p.x BETWEEN 0 AND i.width - t.width AND p.y BETWEEN 0 AND i.height - t.height"""


ALIGNED_PIXELS = f"""
    SELECT review_id, t.x AS dx, t.y AS dy, i.lum3 / 3 AS image_gray, t.lum3 / 3 AS template_gray
    FROM {_join_window_pixels(_REVIEWS)}"""

OUTCOMES_PER_SUCCESS_RATE = f"""
    WITH sums AS (SELECT review_id, template_id, is_match, {WINDOW_SUMS} FROM {_join_window_pixels(_REVIEWS)} GROUP BY ALL),
    rated AS (SELECT template_id, is_match, {COEF} AS coef, unnest(range(50, 100, 5))::INT AS success_rate FROM sums),
    classified AS (SELECT *, round(coef * 1e6) >= success_rate * 10000 AS predicted FROM rated)
    SELECT template_id, success_rate,
        count(*) FILTER (predicted AND is_match) AS true_positives,
        count(*) FILTER (predicted AND NOT is_match) AS false_positives,
        count(*) FILTER (NOT predicted AND is_match) AS false_negatives,
        count(*) FILTER (NOT predicted AND NOT is_match) AS true_negatives,
        true_positives / nullif(true_positives + false_positives, 0) AS "precision",
        true_positives / nullif(true_positives + false_negatives, 0) AS recall
    FROM classified WHERE predicted IS NOT NULL AND is_match IS NOT NULL GROUP BY template_id, success_rate"""

MEAN_TEMPLATES = f"""
    SELECT template_id, t.x AS dx, t.y AS dy, sum(i.lum3)::DOUBLE / (3 * count(*)) AS mean_gray,
        count(*) AS placement_count
    FROM {_join_window_pixels(_CONFIRMED)} GROUP BY ALL"""
