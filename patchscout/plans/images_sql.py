"""DuckDB reference queries for the jobs in :mod:`patchscout.plans.images`."""

from patchscout.plans.shared_sql import (
    IMAGE_GRAYS,
    halved,
    is_valid,
    resampling,
    samples,
)

_SAMPLES = samples("images", "image_id")

IMAGE_HEADERS = f"""
    SELECT DISTINCT image_id, image.origin, image.width, image.height, image.n_channels, {is_valid()} AS is_valid,
        CASE WHEN {is_valid()} THEN image.n_channels = 1 END AS is_gray
    FROM images"""

CHANNEL_SAMPLES = f"SELECT image_id, x, y, channel, value FROM {_SAMPLES}"

IMAGES_WITHOUT_ALPHA = f"""
    SELECT image_id, width, height, least(n_channels, 3) AS n_channels,
        string_agg(printf('%02x', value), '' ORDER BY y, x, channel) AS data_hex
    FROM {_SAMPLES} WHERE channel < 3 GROUP BY ALL"""

RESIZED_IMAGES = f"""
    WITH bytes AS MATERIALIZED (FROM {_SAMPLES})
    SELECT image_id, new_width AS width, new_height AS height, n_channels,
        string_agg(printf('%02x', value), '' ORDER BY new_y, new_x, channel) AS data_hex
    FROM {resampling("(SELECT DISTINCT image_id, width, height FROM bytes)", "0.75")}
    JOIN bytes USING (image_id, width, height, x, y) GROUP BY ALL"""

GRAY_PIXELS = f"SELECT image_id, x, y, lum3 / 3 AS color FROM {IMAGE_GRAYS}"

IMAGE_PYRAMID = f"""
    WITH large AS (SELECT * EXCLUDE (opaque) FROM {IMAGE_GRAYS}),
        medium AS (FROM {halved("large", "image_id")}), small AS (FROM {halved("medium", "image_id")})
    SELECT image_id, level, width, height, x, y, lum3 / 3 AS color
    FROM (SELECT 3 AS level, * FROM large UNION ALL SELECT 2, * FROM medium UNION ALL SELECT 1, * FROM small)"""

ARGB_CHANNELS = """
    SELECT line_id, scan_id, y, x, pixel >> 24 & 255 AS alpha, pixel >> 16 & 255 AS red, pixel >> 8 & 255 AS green,
        pixel & 255 AS blue
    FROM (SELECT *, unnest(range(len(argb)))::INT AS x, unnest(argb) AS pixel
        FROM (SELECT DISTINCT * FROM scan_lines))"""

GRAY_ARGB = f"""
    SELECT line_id, x, if(alpha < 128, alpha, alpha - 256) * 16777216 + (red + green + blue) // 3 * 65793 AS gray_argb
    FROM ({ARGB_CHANNELS})"""
