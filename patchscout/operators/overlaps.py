"""Greedy non-maximum suppression, exact for any number of boxes per image.

Boxes are partitioned by grid cell. Each box is owned by the cell containing its centre (``home``) and
replicated to every other cell where it could conflict with an owned box. Each cell runs greedy
suppression locally and defers only the decisions that depend on a replica's status to a later pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead, lit

from patchscout.batches import (
    OutputChunk,
    records_to_chunk,
    to_structured_array,
    map_batches,
    columns_except,
    repartition_by_keys,
)
from patchscout.functions.scores import is_accepted, to_millionths
from patchscout.kernels import overlaps
from patchscout.operators.joins import filter_by_ids
from patchscout.operators.placements import PAIR_KEYS
from patchscout.operators.reports import BOX
from patchscout.sources.storage import checkpoint

CELL_SIDE = 256
GRID_KEYS = ["tier", "cell_x", "cell_y"]

# Union and checkpoint the kept boxes after this many passes to limit the size of the query plan.
PASSES_PER_MERGE = 16


def suppress_overlaps(reports: DataFrame, cell_side: int = CELL_SIDE) -> DataFrame:
    """Apply non-maximum suppression to the accepted reports of each image-template pair.

    A report is dropped if its intersection over union (IoU) with a higher-ranked kept report exceeds
    0.5. Reports rank by descending coefficient, then ascending ``report_id``. Conflicting boxes contain
    each other's centre, and their longer sides differ by less than a factor of two. Larger boxes are
    therefore assigned to coarser grid tiers, and a box is replicated only to the cells it intersects.
    """

    def tier_sql(length: str) -> str:
        return f"length(bin((8 * ({length})) div {cell_side})) - 1"

    def run_pass(boxes: DataFrame) -> DataFrame:
        max_side = "bigint(greatest(template_width, template_height))"
        tiers = f"explode(sequence({tier_sql(f'{max_side} div 2')}, {tier_sql(f'{max_side} * 2')})) AS tier"
        cell_boxes = _assign_grid_cells(
            boxes.selectExpr("*", tiers).withColumn(
                "home", expr(f"tier = {tier_sql(max_side)}")
            ),
            cell_side,
        )
        return _run_suppression_pass(
            cell_boxes,
            PAIR_KEYS,
            ["weakness", "report_id"],
            overlaps.over_half_of_union,
        )

    # Deduplicate identical boxes, as only the top-ranked one can be kept. This bounds the number of boxes per cell.
    best_report = expr("min(struct(-coefficient AS weakness, report_id)) AS strongest")
    candidates = (
        reports.where(is_accepted())
        .groupBy(*PAIR_KEYS, *BOX)
        .agg(best_report)
        .select(*PAIR_KEYS, *BOX, "strongest.*")
    )
    return _suppress_until_converged(candidates, run_pass).selectExpr(
        "report_id", *PAIR_KEYS, *BOX, "-weakness AS coefficient"
    )


def suppress_overlaps_across_variants(
    matches: DataFrame, longest_side: int, cell_side: int = CELL_SIDE
) -> DataFrame:
    """Apply non-maximum suppression per ``image_id`` across all templates and variants.

    A match is dropped if its overlap with a higher-ranked kept match exceeds half of the smaller
    window. Matches rank by descending rounded score, then ``template_id``, rotation, scale, x and y.
    No window side may exceed ``longest_side``.
    """
    order = ["weakness", "template_id", "rotation", "scale", "x", "y"]

    def run_pass(boxes: DataFrame) -> DataFrame:
        single_tier = boxes.withColumns({"tier": lit(0), "home": lit(True)})
        cell_boxes = _assign_grid_cells(
            single_tier, max(cell_side, 2 * longest_side), margin=longest_side // 2 + 1
        )
        # Drop the constant tier to avoid a second shuffle: Spark prunes constants from grouping keys but not partitioning keys.
        return _run_suppression_pass(
            cell_boxes.drop("tier"), ["image_id"], order, overlaps.over_half_of_smaller
        )

    return _suppress_until_converged(
        matches.withColumn("weakness", -to_millionths()), run_pass
    ).select(*matches.columns)


def _suppress_until_converged(
    boxes: DataFrame, sweep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repeat the suppression pass ``sweep`` until no box is undecided, then return the kept boxes."""
    candidates = boxes.withColumn("kept", lit(False))
    kept_per_pass = []
    while True:
        unsuppressed = checkpoint(sweep(candidates))
        kept_per_pass.append(unsuppressed.where("kept"))
        kept_boxes = reduce(DataFrame.unionByName, kept_per_pass)
        undecided_boxes = unsuppressed.where("NOT kept")
        if not undecided_boxes.count():
            return kept_boxes
        if len(kept_per_pass) >= PASSES_PER_MERGE:
            kept_boxes = checkpoint(kept_boxes)
            kept_per_pass = [kept_boxes]
        candidates = undecided_boxes.unionByName(
            filter_by_ids(kept_boxes, undecided_boxes, "image_id")
        )


def _assign_grid_cells(boxes: DataFrame, cell_side: int, margin: int = 0) -> DataFrame:
    """Replicate each box to every cell of its ``tier`` within ``margin`` of it. At most one copy has ``home`` set."""

    # Shift the grid origin slightly outside the image so that boxes crossing the image edge need no extra pass.
    def cell_index_sql(position: str) -> str:
        return f"floor(({position} + {cell_side // 16 + margin}) / shiftleft({cell_side}L, tier))"

    for axis, size_col in (("x", "template_width"), ("y", "template_height")):
        offsets = (-margin, f"{size_col} div 2", f"{size_col} - 1 + {margin}")
        first_cell, centre_cell, last_cell = (
            cell_index_sql(f"bigint({axis}) + {offset}") for offset in offsets
        )
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
        boxes = boxes.withColumn("home", expr(f"home AND cell_{axis} = {centre_cell}"))
    return boxes


def _run_suppression_pass(
    cell_boxes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    overlap_predicate: overlaps.OverlapPredicate,
) -> DataFrame:
    """Run one pass and return the previously undecided boxes that were not suppressed, with ``kept`` updated.

    Boxes are shuffled once, and the window's sort makes each cell's rows contiguous for the kernel. A cell
    that spans batches is buffered until its last row arrives.
    """
    cell_keys = [*keys, *(name for name in GRID_KEYS if name in cell_boxes.columns)]
    box_columns = [*order, *columns_except(cell_boxes, *cell_keys, *order)]
    buffered_batches: list[pa.RecordBatch] = []

    def kernel(batch: pa.RecordBatch) -> Iterator[OutputChunk]:
        cell_ends = np.flatnonzero(batch["is_last"].to_numpy(zero_copy_only=False))
        if not len(cell_ends):
            buffered_batches.append(batch)
            return
        complete_cells = pa.concat_batches(
            [*buffered_batches, batch.slice(0, cell_ends[-1] + 1)]
        )
        buffered_batches[:] = [batch.slice(cell_ends[-1] + 1)]
        is_last = complete_cells["is_last"].to_numpy(zero_copy_only=False)
        boxes = to_structured_array(
            complete_cells.select(box_columns).to_struct_array(),
            cell=pa.array(is_last.cumsum() - is_last),
        )
        statuses = overlaps.non_max_suppression(boxes, overlap_predicate)
        output_mask = boxes["home"] & ~boxes["kept"] & (statuses != overlaps.SUPPRESSED)
        yield {
            **records_to_chunk(boxes[output_mask]),
            "row": cell_ends[boxes["cell"][output_mask]],
            "kept": statuses[output_mask] == overlaps.KEPT,
        }

    rank_window = Window.partitionBy(*cell_keys).orderBy(*box_columns)
    sorted_boxes = (
        repartition_by_keys(cell_boxes, *cell_keys)
        .withColumn("is_last", lead("kept").over(rank_window).isNull())
        .drop(*GRID_KEYS)
    )
    return map_batches(
        sorted_boxes,
        kernel,
        cell_boxes.select(*box_columns).drop("home").schema.toNullable().toDDL(),
        keys,
    )
