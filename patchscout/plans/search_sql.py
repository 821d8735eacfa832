"""DuckDB reference queries for the jobs in :mod:`patchscout.plans.search`."""

from patchscout.plans.shared_sql import (
    FULL_SIZE_SCORES,
    HALF_SIZE_SCORES,
    IMAGE_GRAYS,
    IS_MATCH,
    TEMPLATE_GRAYS,
    scores,
)

WINDOW_MOMENTS = f"""
    SELECT image_id, template_id, x, y, total::DOUBLE / 3 AS gray_sum, squares::DOUBLE / 9 AS square_sum,
        products::DOUBLE / 9 AS cross_sum
    FROM {HALF_SIZE_SCORES}"""

SCORE_MAPS = f"SELECT image_id, template_id, x, y, coef FROM {scores(IMAGE_GRAYS, TEMPLATE_GRAYS, inner=True)}"

EXHAUSTIVE_MATCHES = f"""
    SELECT image_id, template_id, x, y, template_width, template_height, coef
    FROM {FULL_SIZE_SCORES} WHERE {IS_MATCH}"""

MASKED_MATCHES = f"""
    SELECT image_id, template_id, x, y, n::INT AS used_pixels, coef
    FROM {scores(IMAGE_GRAYS, f"(FROM {TEMPLATE_GRAYS} WHERE opaque)", inner=False)} WHERE {IS_MATCH}"""

BEST_PLACEMENTS = f"""
    SELECT image_id, template_id, x, y, coef, {IS_MATCH} AS is_match FROM {FULL_SIZE_SCORES} WHERE coef IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY image_id, template_id ORDER BY round(coef * 1e6) DESC, x, y) = 1"""

TOP_IMAGES_PER_TEMPLATE = f"""
    SELECT template_id,
        (row_number() OVER (PARTITION BY template_id ORDER BY round(coef * 1e6) DESC, image_id))::INT AS rank,
        image_id, x, y, coef
    FROM ({BEST_PLACEMENTS}) QUALIFY rank <= 20"""
