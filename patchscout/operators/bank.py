"""The template bank, which distributes a search's templates to every tile by broadcast or shuffle."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patchscout.batches import OutputChunk, group_indices, map_batches, columns_except
from patchscout.functions.images import is_valid
from patchscout.kernels.correlation import TileStack
from patchscout.kernels.search import Variant, pyramid_margin
from patchscout.operators.joins import copartition_with_blocks
from patchscout.operators.tiles import TILE_COLUMNS, TILE_SIDE, Tiling, stack_tiles
from patchscout.settings import FULL_SIZE, Region, SearchSettings

# Size limits in bytes. A bank too large to broadcast is shuffled to the tiles in blocks.
MAX_BROADCAST_SIZE = 128 << 20
MAX_BLOCK_SIZE = 32 << 20

# A task builds variants in groups of about this many pixels.
VARIANT_GROUP_PIXELS = 1 << 22

# Within these count and per-template size limits, templates are collected without a separate sizing job.
QUICK_FETCH_TEMPLATES = 256
QUICK_FETCH_BYTES = 128 << 10

# Per-template overhead in bytes on top of the pixel data: the key, header and containing objects.
TEMPLATE_OVERHEAD = 1024

KeyedVariants = list[tuple[object, Variant]]
TileKernel = Callable[[TileStack, KeyedVariants], Iterable[OutputChunk]]
VariantKernel = Callable[[TileStack, Variant], Iterable[OutputChunk]]
BatchKernel = Callable[[pa.RecordBatch, list[dict]], Iterable[OutputChunk]]

# The source row of each layer, a full or partial tile stack, and the variants to search for in it.
WorkItem = tuple[np.ndarray, TileStack, KeyedVariants]


class VariantPruner(NamedTuple):
    """Selects which variants to search for in which tiles before scoring. Consumes the tile ``columns``."""

    parts: Callable[
        [pa.RecordBatch, np.ndarray, TileStack, KeyedVariants], Iterable[WorkItem]
    ]
    columns: tuple[str, ...] = ()


NO_PRUNING = VariantPruner(lambda _, *work_item: [work_item])


class _TileProcessor(NamedTuple):
    """Applies a kernel to tiles and templates within a task, regardless of how the templates were distributed."""

    kernel: TileKernel
    narrowing: VariantPruner
    settings: SearchSettings = FULL_SIZE
    masked: bool = False

    def _variant_groups(self, templates: Iterable[dict]) -> Iterator[KeyedVariants]:
        group, pixel_count = [], 0
        for template, rotation, scale in product(
            templates, self.settings.rotations, self.settings.scales
        ):
            if pixel_count >= VARIANT_GROUP_PIXELS:
                yield group
                group, pixel_count = [], 0
            variant = Variant(template["image"], rotation, scale, self.masked)
            group.append((template["key"], variant))
            pixel_count += variant.width * variant.height + TEMPLATE_OVERHEAD // 8
        yield group

    def visit(
        self, batch: pa.RecordBatch, rows: Sequence[int], templates: Iterable[dict]
    ) -> Iterator[OutputChunk]:
        """Yield the kernel's output chunks for the given tile rows and every template variant."""
        for variants in self._variant_groups(templates):
            variants.sort(key=lambda item: (item[1].width, item[1].height))
            for stacked in stack_tiles(batch, rows):
                for source_rows, stack, candidates in self.narrowing.parts(
                    batch, *stacked, variants
                ):
                    for chunk in self.kernel(stack, candidates):
                        chunk["row"] = source_rows[chunk.pop("layer")]
                        yield chunk


def scan_blocks(
    tiles: DataFrame,
    kernel: TileKernel,
    schema: str,
    pruner: VariantPruner = NO_PRUNING,
) -> DataFrame:
    """Run a kernel over tiles that are already joined to small blocks of templates.

    Each row has a unique ``block`` id and that block's ``members``: structs of ``key`` and ``image``.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[OutputChunk]:
        for rows in group_indices(batch["block"].to_pylist()).values():
            yield from _TileProcessor(kernel, pruner).visit(
                batch, rows, batch["members"][rows[0]].as_py()
            )

    return map_batches(
        tiles,
        process_batch,
        schema,
        columns_except(tiles, *TILE_COLUMNS, "block", "members"),
    )


class _BlockScanner:
    """Scans the output of :func:`copartition_with_blocks`, keeping only the current template block in memory."""

    def __init__(self, kernel: BatchKernel):
        self.kernel = kernel
        self.block = None
        self.members = []

    def __call__(self, batch: pa.RecordBatch) -> Iterator[OutputChunk]:
        start = 0
        for (block, is_header), run in groupby(
            zip(batch["block"].to_pylist(), batch["members"].is_valid().to_pylist())
        ):
            rows = batch.slice(start, len(list(run)))
            if is_header:
                self.block, self.members = block, rows["members"][0].as_py()
            elif block == self.block:
                for chunk in self.kernel(rows, self.members):
                    yield {**chunk, "row": chunk["row"] + start}
            start += len(rows)


class TemplateBank:
    """A reusable set of valid templates and search settings, with size statistics computed once.

    ``templates`` has one key column and ``image``. A bank of up to ``broadcast_weight`` bytes is broadcast,
    which avoids a join. A larger bank stays distributed and is co-partitioned with the tiles in blocks.
    With ``masked``, template pixels whose alpha is 0 are excluded from scoring.
    """

    def __init__(
        self,
        templates: DataFrame,
        settings: SearchSettings = FULL_SIZE,
        masked: bool = False,
        tile_side: int = TILE_SIDE,
        broadcast_weight: int = MAX_BROADCAST_SIZE,
        block_weight: int = MAX_BLOCK_SIZE,
    ):
        (self.key,) = columns_except(templates, "image")
        self.settings = settings
        self.masked = masked
        self.tile_side = tile_side
        self.templates = templates.where(is_valid())
        self._members = self.templates.selectExpr(
            f"{self.key} AS key",
            "struct(image.width, image.height, image.n_channels, image.data) AS image",
        )
        members = self._quick_fetch()
        count, data_bytes, width, height = self._measure(members)
        if any(rotation % 180 for rotation in settings.rotations):
            width = height = max(width, height)
        self.largest = [
            int(min(side * max(settings.scales), 2**30)) for side in (width, height)
        ]

        total_bytes = data_bytes + count * TEMPLATE_OVERHEAD
        self._blocks = math.ceil(min(total_bytes / block_weight, count))
        self.is_broadcast = total_bytes <= broadcast_weight
        self._broadcast = None
        if self.is_broadcast:
            members = (
                self._members.toArrow().to_pylist() if members is None else members
            )
            self._broadcast = templates.sparkSession.sparkContext.broadcast(members)

    def _quick_fetch(self) -> list[dict] | None:
        """Collect all templates with a bounded fetch, or return None if there are too many or any is too large."""
        capped_image = (
            f"if(length(image.data) <= {QUICK_FETCH_BYTES}, image, NULL) AS image"
        )
        rows = (
            self._members.selectExpr("key", capped_image)
            .coalesce(1)
            .take(QUICK_FETCH_TEMPLATES + 1)
        )
        is_complete = len(rows) <= QUICK_FETCH_TEMPLATES and all(
            row.image for row in rows
        )
        return [row.asDict(recursive=True) for row in rows] if is_complete else None

    def _measure(self, members: list[dict] | None) -> tuple[int, int, int, int]:
        """Return the template count, total data size in bytes, and maximum width and height."""
        if members is None:
            agg_exprs = (
                "count(*)",
                "sum(length(image.data))",
                "max(image.width)",
                "max(image.height)",
            )
            return self._members.selectExpr(*agg_exprs).first()
        images = [member["image"] for member in members]
        max_sides = (
            max((image[side] for image in images), default=1)
            for side in ("width", "height")
        )
        return len(images), sum(len(image["data"]) for image in images), *max_sides

    @cached_property
    def fingerprint(self) -> str:
        """A short hash of the templates and settings."""
        (content_hash,) = self._members.selectExpr(
            "bit_xor(xxhash64(key, image))"
        ).first()
        return hashlib.sha256(
            repr((content_hash, self.settings, self.masked)).encode()
        ).hexdigest()[:12]

    def tiling(
        self,
        downsample_steps: int = 0,
        margin: int = 0,
        padded: bool = False,
        region: Region = Region(),
    ) -> Tiling:
        """Return a tiling that fits the largest variant's windows after ``downsample_steps`` 2x reductions."""
        overlap_x, overlap_y = (
            max((side >> downsample_steps) - 1, 0) for side in self.largest
        )
        return Tiling(
            overlap_x,
            overlap_y,
            downsample_steps,
            margin,
            padded,
            self.tile_side,
            region,
        )

    def pyramid_tiling(self) -> Tiling:
        """Return a full-resolution tiling with enough margin for an exact search across all pyramid levels."""
        return self.tiling(
            margin=pyramid_margin(self.settings.levels, min(self.largest))
        )

    def scan_batches(
        self, tiles: DataFrame, kernel: BatchKernel, schema: str, keys: Sequence[str]
    ) -> DataFrame:
        """Run a kernel over tile batches, passing templates (``key`` and ``image``) all at once or block by block."""
        broadcast = self._broadcast
        if broadcast is None:
            copartitioned = copartition_with_blocks(
                tiles, self._members, self._blocks, [*keys, "across", "down"]
            )
            return map_batches(copartitioned, _BlockScanner(kernel), schema, keys)
        return map_batches(
            tiles, lambda batch: kernel(batch, broadcast.value), schema, keys
        )

    def scan_tiles(
        self,
        tiles: DataFrame,
        kernel: TileKernel,
        schema: str,
        pruner: VariantPruner = NO_PRUNING,
    ) -> DataFrame:
        """Run a kernel over tile stacks, one size-limited group of variants at a time."""
        processor = _TileProcessor(kernel, pruner, self.settings, self.masked)

        def process_batch(
            batch: pa.RecordBatch, templates: list[dict]
        ) -> Iterator[OutputChunk]:
            return processor.visit(batch, range(len(batch)), templates)

        return self.scan_batches(
            tiles,
            process_batch,
            schema,
            columns_except(tiles, *TILE_COLUMNS, *pruner.columns),
        )

    def scan(
        self,
        tiles: DataFrame,
        kernel: VariantKernel,
        schema: str,
        pruner: VariantPruner = NO_PRUNING,
    ) -> DataFrame:
        """Run a kernel for every tile stack and variant; its output chunks identify their tile by ``layer``.

        Output rows have the raster's keys, the template's key, ``rotation``, ``scale`` and the kernel's columns.
        """
        key = self.key

        def process_stack(
            stack: TileStack, variants: KeyedVariants
        ) -> Iterator[OutputChunk]:
            for template_id, variant in variants:
                for chunk in kernel(stack, variant):
                    yield {
                        **chunk,
                        key: template_id,
                        "rotation": variant.rotation,
                        "scale": variant.scale,
                    }

        # Add columns that are constant across variants as literals, so Spark can prune them if unused.
        variant_cols = {
            ("rotation", "int"): self.settings.rotations,
            ("scale", "double"): self.settings.scales,
        }
        constant_cols = {
            name: lit(values[0])
            for (name, _), values in variant_cols.items()
            if len(values) == 1
        }
        varying_fields = [
            f"{name} {dtype}"
            for name, dtype in variant_cols
            if name not in constant_cols
        ]
        key_field = f"{key} {self.templates.schema[key].dataType.simpleString()}"
        result = self.scan_tiles(
            tiles,
            process_stack,
            ", ".join([key_field, *varying_fields, schema]),
            pruner,
        ).withColumns(constant_cols)
        leading_cols = [
            *columns_except(tiles, *TILE_COLUMNS, *pruner.columns),
            key,
            "rotation",
            "scale",
        ]
        return result.select(*leading_cols, *columns_except(result, *leading_cols))
