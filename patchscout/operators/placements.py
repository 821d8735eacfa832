"""Operations on *probes*: rows that specify an image, a template and a location to evaluate.

Reports, reviews and requests are all probes. They are grouped into bundles by image and template, so
an image is joined and decoded once for all its bundles. Large images are split across several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, inline, lit, xxhash64

from patchscout.batches import (
    OutputChunk,
    records_to_chunk,
    to_structured_array,
    group_indices,
    map_batches,
    map_rows,
    columns_except,
    repartition_by_keys,
)
from patchscout.functions.images import IMAGE_TYPE, is_valid
from patchscout.kernels.correlation import (
    GATHER_PIXELS,
    TemplateRaster,
    TileSpan,
    TileStack,
)
from patchscout.kernels.rasters import array_to_image, image_to_lum3, image_to_array
from patchscout.kernels.search import Variant, hill_climb
from patchscout.operators.joins import ROWS_PER_SLICE, HotKeySalter
from patchscout.settings import RIGHT_ANGLES

PAIR_KEYS = ["image_id", "template_id"]

# Same-sized images probed with the same template are stacked, up to this many pixels per stack.
STACK_PIXELS = 1 << 19

# Images above this pixel count are split into horizontal bands of roughly this size.
BAND_PIXELS = 1 << 18

ProbeKernel = Callable[[TileStack, Variant, np.ndarray], Iterable[OutputChunk]]


def bundle_by_image(
    probes: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Group probes by image, returning the image columns and ``bundles``: structs of ``template_id``, ``template`` and ``probes``.

    Probes are deduplicated, and those with an unknown or invalid image or template are dropped. Images
    with many probes are salted across several tasks, and no row holds more than ``rows_per_slice`` probes.
    """
    probe_columns = columns_except(probes, *PAIR_KEYS)
    probes = probes.dropna(subset=PAIR_KEYS)
    salter = HotKeySalter(probes, ["image_id"], rows_per_slice)
    slice_window = Window.partitionBy(*salter.salted_keys).orderBy(
        "template_id", *probe_columns
    )
    row_number = F.row_number().over(slice_window) if salter.found else lit(0)
    bundles = (
        salter.fact_side(probes)
        .withColumn("bundle", floor(row_number / rows_per_slice))
        .groupBy(*salter.salted_keys, "template_id", "bundle")
        .agg(expr(f"collect_list(struct({', '.join(probe_columns)})) AS probes"))
        .join(
            templates.where(is_valid()).selectExpr("template_id", "image AS template"),
            "template_id",
        )
        .groupBy(*salter.salted_keys, "bundle")
        .agg(expr("collect_list(struct(template_id, template, probes)) AS bundles"))
    )
    return bundles.join(
        salter.lookup_side(images.where(is_valid())), salter.salted_keys
    ).select(*images.columns, "bundles")


def bundle_probes(
    probes: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Explode the output of :func:`bundle_by_image` into one row per bundle."""
    return bundle_by_image(probes, images, templates, rows_per_slice).select(
        *images.columns, inline("bundles")
    )


def group_records(
    records: np.ndarray, *names: str
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Group records by the named fields, yielding a single group if no fields are given."""
    if not names:
        yield (), records
        return
    for group_key, indices in group_indices(
        *(records[name].tolist() for name in names)
    ).items():
        yield group_key, records[indices]


def map_probes(
    probes: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    kernel: ProbeKernel,
    schema: str,
    rows_per_slice: int = ROWS_PER_SLICE,
    margin: str = "0",
) -> DataFrame:
    """Call ``kernel(stack, variant, probes)`` for each stack of image bands and each variant that fits in it.

    Probes and the kernel's output chunks identify their image by ``layer``. Probes select a variant by
    ``rotation`` and ``scale``; without these columns, the untransformed template is used. Each band receives
    all probes for its image and is responsible for the anchors it owns. ``margin`` is a SQL expression
    for how many pixel rows beyond those anchors a ``probe`` may need to score.
    """
    variant_columns = ("rotation", "scale") if "rotation" in probes.columns else ()
    if variant_columns:
        probes = probes.where(
            f"rotation IN {RIGHT_ANGLES} AND scale > 0 AND scale < double('inf')"
        )

    def process_batch(batch: pa.RecordBatch) -> Iterator[OutputChunk]:
        for row_indices, stack, template_id, template, records in _stack_bundles(batch):
            for variant_params, variant_probes in group_records(
                records, *variant_columns
            ):
                variant = Variant(template, *variant_params)
                if variant.fits(stack.grays):
                    for chunk in kernel(stack, variant, variant_probes):
                        yield {
                            **chunk,
                            "row": row_indices[chunk["layer"]],
                            "template_id": template_id,
                        }

    bundles = bundle_by_image(
        probes, images.select("image_id", "image"), templates, rows_per_slice
    )
    bands = _split_into_bands(
        bundles, "probe.scale" if variant_columns else "1", margin
    )
    return map_batches(
        bands, process_batch, f"template_id bigint, {schema}", ["image_id"]
    )


def _split_into_bands(bundles: DataFrame, scale: str, margin: str) -> DataFrame:
    """Split each ``image`` into bands, with the vertical span in ``down``. Only bands of large images are shuffled."""

    def max_over_probes_sql(length_sql: str) -> str:
        bundle_max_sql = f"bundle -> array_max(transform(bundle.probes, probe -> double({length_sql})))"
        return f"bigint(least(array_max(transform(bundles, {bundle_max_sql})), image.height))"

    max_side_sql = max_over_probes_sql(
        f"greatest(bundle.template.width, bundle.template.height) * {scale}"
    )
    sized_bundles = bundles.selectExpr(
        "*", f"{max_side_sql} AS reach", f"{max_over_probes_sql(margin)} AS margin"
    )
    sized_bundles = sized_bundles.withColumn(
        "step", expr(f"greatest({BAND_PIXELS} div image.width, reach, 2 * margin, 1)")
    )
    span_sql = "image.height, greatest(own - margin, 0), least(own + step + margin + reach, image.height), own"
    stride_sql = "image.width * image.n_channels"
    band_data = expr(
        f"substring(image.data, down[1] * {stride_sql} + 1, (down[2] - down[1]) * {stride_sql})"
    )
    bands = (
        sized_bundles.withColumn(
            "own", expr("explode(sequence(0, image.height - 1, step))")
        )
        .withColumn(
            "down",
            expr(
                f"cast(array({span_sql}, least(own + step, image.height)) AS array<int>)"
            ),
        )
        .withColumn("is_whole", expr("step >= image.height"))
        .withColumn(
            "image",
            col("image")
            .withField("data", band_data)
            .withField("height", expr("down[2] - down[1]")),
        )
    )
    unsplit_images, split_bands = (
        bands.where(condition).select(*bundles.columns, "down")
        for condition in ("is_whole", "NOT is_whole")
    )
    return unsplit_images.union(
        repartition_by_keys(split_bands, "image_id", "down", xxhash64("bundles"))
    )


def _stack_bundles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, TileStack, int, dict, np.ndarray]]:
    """Stack bundles by template, band width and span, yielding (row indices, stack, template ID, template, probes)."""
    grays = [image_to_lum3(image.as_py()) for image in batch["image"]]
    spans = [TileSpan(*span) for span in batch["down"].to_pylist()]
    bundles = batch["bundles"].flatten()
    parent_rows = batch["bundles"].value_parent_indices().to_numpy()
    band_shapes = [(grays[row].shape[1], spans[row]) for row in parent_rows]
    for (template_id, (width, y_span)), bundle_indices in group_indices(
        bundles.field("template_id").to_pylist(), band_shapes
    ).items():
        template = bundles.field("template")[bundle_indices[0]].as_py()
        for stack_indices in map(
            list,
            batched(
                bundle_indices,
                max(STACK_PIXELS // (width * (y_span.stop - y_span.start)), 1),
            ),
        ):
            stack = TileStack(
                np.array([grays[row] for row in parent_rows[stack_indices]]),
                TileSpan(width, 0, width, 0, width),
                y_span,
            )
            probes = bundles.field("probes").take(stack_indices)
            records = to_structured_array(
                probes.flatten(), layer=probes.value_parent_indices()
            )
            yield parent_rows[stack_indices], stack, template_id, template, records


def _filter_owned_probes(
    stack: TileStack, pattern: TemplateRaster, probes: np.ndarray
) -> np.ndarray:
    """Return the probes whose anchor is owned by the band and whose window is in bounds."""
    is_owned = (probes["y"] >= stack.down.own_start) & (
        probes["y"] < stack.down.own_stop
    )
    return probes[is_owned & stack.holds(pattern, probes["x"], probes["y"])]


def _build_output_schema(placements: DataFrame, schema: str) -> str:
    return f"{placements.drop(*PAIR_KEYS).schema.toNullable().toDDL()}, {schema}"


def map_windows(
    placements: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    compute_columns: Callable[[np.ndarray, TemplateRaster], OutputChunk],
    schema: str,
) -> DataFrame:
    """Return the placements ``(x, y)`` whose window lies inside the image, with columns computed from that window.

    ``compute_columns`` receives the windows' lum3 values, one window per row, and the variant's raster.
    """

    def kernel(
        stack: TileStack, variant: Variant, probes: np.ndarray
    ) -> Iterator[OutputChunk]:
        pattern = variant.pattern()
        owned_probes = _filter_owned_probes(stack, pattern, probes)
        chunk_size = GATHER_PIXELS // pattern.weights.size + 1
        for start in range(0, len(owned_probes), chunk_size):
            probe_chunk = owned_probes[start : start + chunk_size]
            windows = stack.windows(
                pattern, probe_chunk["layer"], probe_chunk["x"], probe_chunk["y"]
            )
            yield {**records_to_chunk(probe_chunk), **compute_columns(windows, pattern)}

    return map_probes(
        placements, images, templates, kernel, _build_output_schema(placements, schema)
    )


def score_placements(
    placements: DataFrame, images: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compute ``coef`` for each placement, dropping placements that have no score."""

    def score_windows(windows: np.ndarray, pattern: TemplateRaster) -> OutputChunk:
        return {"coef": pattern.score(windows)}

    return map_windows(
        placements, images, templates, score_windows, "coef double"
    ).where("coef IS NOT NULL")


def align_template(
    placements: DataFrame, images: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return the aligned ``image_lum3`` and ``template_lum3`` for each in-bounds placement and offset ``(dx, dy)``."""

    def pair_pixels(windows: np.ndarray, pattern: TemplateRaster) -> OutputChunk:
        template_pixels = np.broadcast_to(
            pattern.weights.astype(np.int16).ravel(), windows.shape
        )
        return {"window": windows, "pattern": template_pixels, "width": pattern.width}

    schema = "window array<smallint>, pattern array<smallint>, width int"
    pixel_pairs = map_windows(
        placements, images, templates, pair_pixels, schema
    ).selectExpr("*", "posexplode(window)")
    return pixel_pairs.selectExpr(
        *placements.columns,
        "pos % width AS dx",
        "int(pos div width) AS dy",
        "int(col) AS image_lum3",
        "int(pattern[pos]) AS template_lum3",
    )


def crop_windows(
    placements: DataFrame,
    images: DataFrame,
    templates: DataFrame,
    image_columns: Sequence[str] = (),
) -> DataFrame:
    """Crop each in-bounds placement's window into an ``image`` column, preserving all channels.

    Windows have the size of the untransformed template. ``image_columns`` are passed through from ``images``.
    """

    def kernel(
        image: dict, template: dict, probes: np.ndarray
    ) -> Iterator[OutputChunk]:
        pixels = image_to_array(image)
        width = template["width"]
        height = template["height"]
        for values in probes.tolist():
            probe = dict(zip(probes.dtype.names, values))
            x, y = probe["x"], probe["y"]
            if 0 <= x <= image["width"] - width and 0 <= y <= image["height"] - height:
                yield {
                    **probe,
                    "image": array_to_image(pixels[y : y + height, x : x + width]),
                }

    bundles = bundle_probes(placements, images, templates)
    schema = _build_output_schema(placements, f"image {IMAGE_TYPE}")
    return map_rows(
        bundles,
        kernel,
        ["image", "template", "probes"],
        schema,
        [*PAIR_KEYS, *image_columns],
    )


def climb_to_peak(
    placements: DataFrame, images: DataFrame, templates: DataFrame
) -> DataFrame:
    """Hill-climb from each placement that has a score until no neighbour scores higher.

    ``x``, ``y`` and ``coef`` describe the local maximum, reached after ``move_count`` moves.
    """

    def kernel(
        stack: TileStack, variant: Variant, probes: np.ndarray
    ) -> Iterator[OutputChunk]:
        pattern = variant.pattern()
        owned_probes = _filter_owned_probes(stack, pattern, probes)
        initial_scores = stack.scores_at(
            pattern, owned_probes["layer"], owned_probes["x"], owned_probes["y"]
        )
        has_score = ~np.isnan(initial_scores.coef)
        peaks, move_counts = hill_climb(stack, pattern, initial_scores.take(has_score))
        yield {
            **records_to_chunk(owned_probes[has_score]),
            **peaks._asdict(),
            "move_count": move_counts,
        }

    schema = _build_output_schema(placements, "coef double, move_count int")
    # Hill climbing can reach any position, so the margin must cover the whole image.
    return map_probes(
        placements, images, templates, kernel, schema, margin="image.height"
    )
