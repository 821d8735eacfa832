"""Restrict a collection-wide search to anchors within rectangular regions of interest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    map_from_entries,
    struct,
)

from patchscout.batches import group_indices, columns_except
from patchscout.kernels.correlation import TileStack
from patchscout.operators.bank import KeyedVariants, VariantPruner, WorkItem
from patchscout.settings import Region


def within_region(region: Region, pyramid_level: int) -> VariantPruner:
    """Build a pruner that restricts scoring to the anchors within ``region`` in every raster."""

    def prune(
        _: pa.RecordBatch,
        row_indices: np.ndarray,
        stack: TileStack,
        variants: KeyedVariants,
    ) -> Iterator[WorkItem]:
        return _crop_to_region(row_indices, stack, variants, region, pyramid_level)

    return VariantPruner(prune)


def with_regions(
    tiles: DataFrame, regions: DataFrame, template_key: str, pyramid_level: int
) -> tuple[DataFrame, VariantPruner]:
    """Return the tiles joined with their ``regions``, and a pruner that restricts scoring to those regions.

    Each row of ``regions`` has the template key, a subset of the raster keys and the bounds, where null means
    unbounded. A raster-template pair may have at most one row; if it has none, all anchors are scored.
    """
    join_keys = columns_except(regions, template_key, *Region._fields)
    bounds = array(
        *(
            coalesce(col(name).cast("bigint"), lit(default))
            for name, default in Region()._asdict().items()
        )
    )
    regions_per_raster = regions.groupBy(*join_keys).agg(
        map_from_entries(collect_set(struct(template_key, bounds)))
    )

    def prune(
        batch: pa.RecordBatch,
        row_indices: np.ndarray,
        stack: TileStack,
        variants: KeyedVariants,
    ) -> Iterator[WorkItem]:
        region_maps = [
            dict(entries or ())
            for entries in batch["regions"].take(row_indices).to_pylist()
        ]
        for key, variant in variants:
            for (region,), layers in group_indices(
                Region(*region_map.get(key, ())) for region_map in region_maps
            ).items():
                yield from _crop_to_region(
                    row_indices[layers],
                    stack.layers(layers),
                    [(key, variant)],
                    region,
                    pyramid_level,
                )

    return tiles.join(
        regions_per_raster.toDF(*join_keys, "regions"), join_keys, "left"
    ), VariantPruner(prune, ("regions",))


def _crop_to_region(
    row_indices: np.ndarray,
    stack: TileStack,
    variants: KeyedVariants,
    region: Sequence[int],
    pyramid_level: int,
) -> Iterator[WorkItem]:
    """For each variant size, crop the tiles to the area covered by windows anchored in the region."""
    if stack.touches(*region):
        sizes = (
            [getattr(variant, dimension) >> pyramid_level for _, variant in variants]
            for dimension in ("width", "height")
        )
        for (width, height), variant_indices in group_indices(*sizes).items():
            yield row_indices, stack.within(
                *region, max(width - 1, 0), max(height - 1, 0)
            ), [variants[index] for index in variant_indices]
