"""Building blocks of the ``*_sql`` modules, which state in DuckDB's SQL what the jobs beside them return.

The statements read the tables as views of the same names. They are definitions to test against and
are not meant to be fast.
"""

COEF = """CASE WHEN n * squares > total * total AND n * template_squares > template_total * template_total THEN
    greatest(-1, least(1, (n * products - total * template_total)::DOUBLE / (
        sqrt((n * squares - total * total)::DOUBLE)
        * sqrt((n * template_squares - template_total * template_total)::DOUBLE)))) END"""

WINDOW_SUMS = """count(*) AS n, sum(i.lum3) AS total, sum(i.lum3 * i.lum3) AS squares, sum(i.lum3 * t.lum3) AS products,
    sum(t.lum3) AS template_total, sum(t.lum3 * t.lum3) AS template_squares"""

IS_MATCH = "round(coef * 1e6) >= 700000"

ACCEPTED_REPORTS = """(
    SELECT DISTINCT * FROM match_reports
    WHERE isfinite(coefficient) AND round(least(coefficient, 1) * 1e6) >= 700000
        AND template_width > 0 AND template_height > 0)"""


def is_valid(image: str = "image") -> str:
    """Whether an image struct is usable."""
    return f"""coalesce({image}.width > 0 AND {image}.height > 0 AND {image}.n_channels IN (1, 3, 4)
        AND octet_length({image}.data) = {image}.width::HUGEINT * {image}.height * {image}.n_channels, false)"""


def samples(table: str, key: str) -> str:
    """One row per byte of each valid image."""
    return f"""(
        SELECT {key}, width, height, n_channels, (i // n_channels % width)::INT AS x,
            (i // n_channels // width)::INT AS y, (i % n_channels)::INT AS channel, ('0x' || digits)::INT AS value
        FROM (
            SELECT {key}, image.width, image.height, image.n_channels, unnest(range(octet_length(image.data))) AS i,
                unnest(regexp_extract_all(hex(image.data), '..')) AS digits
            FROM (SELECT DISTINCT {key}, image FROM {table} WHERE {is_valid()})))"""


def grays(table: str, key: str) -> str:
    """One row per pixel of each valid image, with three times its gray and whether it is opaque."""
    return f"""(
        SELECT {key}, width, height, x, y, (3 * sum(value) FILTER (channel < 3) // least(n_channels, 3))::INT AS lum3,
            bool_and(channel < 3 OR value > 0) AS opaque
        FROM {samples(table, key)} GROUP BY {key}, width, height, n_channels, x, y)"""


def resampling(sizes: str, scale: str) -> str:
    """For each row with a width and height, every position of the resized grid and the position it reads."""
    return f"""(
        WITH resized AS (
            SELECT *, floor(width * {scale}::DOUBLE)::INT AS new_width,
                floor(height * {scale}::DOUBLE)::INT AS new_height
            FROM {sizes}),
        lines AS (SELECT *, unnest(range(new_height))::INT AS new_y FROM resized),
        targets AS (SELECT *, unnest(range(new_width))::INT AS new_x FROM lines)
        SELECT *, round(new_x / new_width * width) AS x, round(new_y / new_height * height) AS y FROM targets)"""


def halved(pixels: str, key: str) -> str:
    """Sized pixel rows at half their size."""
    return f"""(
        WITH whole AS MATERIALIZED (FROM {pixels})
        SELECT {key}, new_width AS width, new_height AS height, new_x AS x, new_y AS y, lum3
        FROM {resampling(f"(SELECT DISTINCT {key}, width, height FROM whole)", "0.5")}
        JOIN whole USING ({key}, width, height, x, y))"""


def scores(images: str, templates: str, inner: bool) -> str:
    """The window sums and ``coef`` of every template at every fitting or inner anchor of every image."""
    return f"""(
        WITH i AS MATERIALIZED (FROM {images}),
        shapes AS (
            SELECT template_id, width, height, list({{x: x, y: y, lum3: lum3}}) AS cells
            FROM {templates} GROUP BY ALL),
        overlays AS (
            SELECT image_id, template_id, x, y, s.width AS template_width, s.height AS template_height,
                unnest(cells) AS t
            FROM i JOIN shapes s ON x + s.width + {int(inner)} <= i.width AND y + s.height + {int(inner)} <= i.height)
        SELECT *, {COEF} AS coef FROM (
            SELECT a.* EXCLUDE (t), {WINDOW_SUMS}
            FROM overlays a JOIN i ON i.image_id = a.image_id AND i.x = a.x + t.x AND i.y = a.y + t.y GROUP BY ALL))"""


def in_region(x: str = "x", y: str = "y") -> str:
    """Whether a position lies in a request's region."""
    bounds = (f"{x} >= x_min", f"{x} < x_max", f"{y} >= y_min", f"{y} < y_max")
    return " AND ".join(f"coalesce({bound}, true)" for bound in bounds)


IMAGE_GRAYS = grays("images", "image_id")
TEMPLATE_GRAYS = grays("templates", "template_id")
FULL_SIZE_SCORES = scores(IMAGE_GRAYS, TEMPLATE_GRAYS, inner=False)
HALF_SIZE_SCORES = scores(
    halved(IMAGE_GRAYS, "image_id"), halved(TEMPLATE_GRAYS, "template_id"), inner=True
)
