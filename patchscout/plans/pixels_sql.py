"""DuckDB reference queries for the jobs in :mod:`patchscout.plans.pixels`."""

from patchscout.plans.shared_sql import resampling

_RASTERS = """
    WITH stored AS (SELECT DISTINCT raster_id, x, y, color, round(3 * color)::INT AS lum3 FROM pixels),
    sizes AS (SELECT raster_id, max(x) + 1 AS width, max(y) + 1 AS height FROM stored GROUP BY raster_id),
    grid AS (SELECT *, unnest(range(width))::INT AS x FROM (SELECT *, unnest(range(height))::INT AS y FROM sizes))"""

PIXEL_EXTENT = f"""{_RASTERS}
    SELECT raster_id, width, height, count(color) AS pixel_count, count(*) - count(color) AS null_count,
        width::BIGINT * height - count(*) AS absent_count
    FROM stored JOIN sizes USING (raster_id) GROUP BY raster_id, width, height"""

MISSING_PIXELS = f"""{_RASTERS}
    SELECT raster_id, x, y, if(stored.x IS NULL, 'absent', 'null_color') AS reason
    FROM grid LEFT JOIN stored USING (raster_id, x, y) WHERE color IS NULL"""

RASTER_STATISTICS = f"""{_RASTERS}
    SELECT raster_id, count(lum3) AS pixel_count, sum(lum3)::DOUBLE / (3 * count(lum3)) AS mean_gray,
        sqrt((count(lum3) * sum(lum3 * lum3) - sum(lum3) * sum(lum3))::DOUBLE / count(lum3)) / 3 AS centered_norm
    FROM stored GROUP BY raster_id"""

REMAPPED_PIXELS = f"""{_RASTERS}
    SELECT m.raster_id, map_id, m.x, m.y, color
    FROM (SELECT raster_id, unnest((SELECT list(pixel_maps) FROM pixel_maps), recursive := true) FROM sizes) m
    LEFT JOIN stored s ON s.raster_id = m.raster_id AND s.x = source_x AND s.y = source_y"""

RESCALED_PIXELS = f"""{_RASTERS}
    SELECT raster_id, scale, new_width AS width, new_height AS height, new_x AS x, new_y AS y, color
    FROM {resampling("(SELECT *, unnest([0.5, 1.0, 1.5, 2.0])::DOUBLE AS scale FROM sizes)", "scale")}
    LEFT JOIN stored USING (raster_id, x, y)"""

ROTATED_PIXELS = f"""{_RASTERS}
    SELECT raster_id, unnest([0, 90, 180, 270]) AS rotation,
        unnest([width, height, width, height]) AS width, unnest([height, width, height, width]) AS height,
        unnest([x, y, width - 1 - x, height - 1 - y]) AS x, unnest([y, width - 1 - x, height - 1 - y, x]) AS y, color
    FROM stored JOIN sizes USING (raster_id)"""

SLIDING_PATCHES = f"""{_RASTERS},
    offsets AS (
        SELECT *, unnest([0, 1, 2, 0, 1, 2]) AS dx, unnest([0, 0, 0, 1, 1, 1]) AS dy
        FROM grid WHERE x < width - 3 AND y < height - 2)
    SELECT a.raster_id, a.x, a.y, dx, dy, color
    FROM offsets a JOIN stored s ON s.raster_id = a.raster_id AND s.x = a.x + dx AND s.y = a.y + dy"""

NEIGHBORHOOD_SUMS = f"""{_RASTERS},
    offsets AS (SELECT *, unnest(range(-1, 3)) AS dx FROM (SELECT *, unnest(range(-1, 3)) AS dy FROM stored))
    SELECT a.raster_id, a.x, a.y, a.color,
        (sum(s.lum3) FILTER (dx < 2 AND dy < 2))::DOUBLE / 3 AS centered_sum,
        (sum(s.lum3) FILTER (dx >= 0 AND dy >= 0))::DOUBLE / 3 AS forward_sum
    FROM offsets a JOIN stored s ON s.raster_id = a.raster_id AND s.x = a.x + dx AND s.y = a.y + dy GROUP BY ALL"""

BOX_SUMS = f"""{_RASTERS},
    offsets AS (SELECT *, unnest(range(8))::INT AS dx FROM (SELECT *, unnest(range(6))::INT AS dy FROM stored))
    SELECT raster_id, o.x - dx AS x, o.y - dy AS y, sum(lum3)::DOUBLE / 3 AS box_sum, count(*)::INT AS pixel_count
    FROM offsets o JOIN sizes USING (raster_id)
    WHERE lum3 IS NOT NULL AND o.x - dx BETWEEN 0 AND width - 8 AND o.y - dy BETWEEN 0 AND height - 6 GROUP BY ALL"""

SUMMED_AREA_TABLE = f"""{_RASTERS},
    along AS (
        SELECT raster_id, x, y, stored.x IS NOT NULL AS is_stored,
            sum(coalesce(lum3, 0)) OVER line AS total, sum(coalesce(lum3 * lum3, 0)) OVER line AS squares
        FROM grid LEFT JOIN stored USING (raster_id, x, y) WINDOW line AS (PARTITION BY raster_id, y ORDER BY x))
    SELECT raster_id, x, y, (sum(total) OVER down)::DOUBLE / 3 AS area_sum,
        (sum(squares) OVER down)::DOUBLE / 9 AS area_square_sum
    FROM along WINDOW down AS (PARTITION BY raster_id, x ORDER BY y) QUALIFY is_stored"""

RASTER_TILES = f"""{_RASTERS}
    SELECT raster_id, x // 32 AS tile_x, y // 32 AS tile_y,
        count(DISTINCT x)::INT AS width, count(DISTINCT y)::INT AS height,
        string_agg(printf('%02x', coalesce(lum3 // 3, 0)), '' ORDER BY y, x) AS data_hex
    FROM grid LEFT JOIN stored USING (raster_id, x, y) GROUP BY raster_id, tile_x, tile_y HAVING count(stored.x) > 0"""
