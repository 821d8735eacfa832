"""Track each template across a camera's frames.

The match selected in a frame depends on the selection in the previous frame, forming an unbounded
dependency chain. To avoid processing a high-volume camera in a single task, its frames are split
into *segments* of bounded length (the ``leg`` column). Each segment computes its exit state for
every possible entry state, these transition tables are composed by pointer doubling, and each
segment is then traversed once from its actual entry state.

A frame's matches are ranked from 0, best first. A *state* is the ``rank`` of the match selected in
the next frame, or -1 if the track is lost there, and the ``start`` of its track, which is null
if the track started before the segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from patchscout.functions.scores import to_millionths
from patchscout.functions.times import MICROS_PER_SECOND
from patchscout.operators.bank import TemplateBank
from patchscout.operators.frames import number_frames, filter_timestamped_frames
from patchscout.operators.matching import find_matches
from patchscout.sources.storage import checkpoint

FRAMES_PER_SEGMENT = 256

SERIES_KEYS = ["camera_id", "template_id"]
FRAME_TYPE = "struct<position:bigint,image_id:bigint>"
STATE_TYPE = f"struct<rank:int,start:{FRAME_TYPE}>"
CHOICE_TYPE = f"struct<here:{FRAME_TYPE},rank:int,start:{FRAME_TYPE}>"


def track_templates(
    images: DataFrame,
    bank: TemplateBank,
    max_gap_seconds: int = 60,
    radius: int = 4,
    frames_per_leg: int = FRAMES_PER_SEGMENT,
) -> DataFrame:
    """Return one match per frame and template, with the image that started its track and its ``step`` in the track.

    A track continues with the best match within ``radius`` of its last anchor, if the camera's next
    frame has one and was captured within ``max_gap_seconds``. Otherwise the frame's best match
    starts a new track.
    """
    gap_micros = expr("unix_micros(captured_at) - unix_micros(previous.captured_at)")
    numbered_frames = number_frames(images).withColumn(
        "follows", gap_micros <= max_gap_seconds * MICROS_PER_SECOND
    )
    rank_window = Window.partitionBy("image_id", "template_id").orderBy(
        -to_millionths(), "x", "y"
    )
    matches = checkpoint(
        find_matches(
            filter_timestamped_frames(images).select("image_id", "image"), bank
        )
        .join(numbered_frames, "image_id")
        .select(*SERIES_KEYS, "image_id", "position", "follows", "x", "y", "coef")
        .withColumn("rank", row_number().over(rank_window) - 1)
    )
    segments = checkpoint(
        _group_into_segments(_with_successors(matches, radius), frames_per_leg)
    )
    selected_ranks = _trace_tracks(
        segments.join(_compute_entry_states(segments), [*SERIES_KEYS, "leg"], "left")
    )
    tracked_matches = matches.join(selected_ranks, ["image_id", "template_id", "rank"])
    return tracked_matches.select(
        *SERIES_KEYS, "image_id", "track_start", "step", "x", "y", "coef"
    )


def _with_successors(matches: DataFrame, radius: int) -> DataFrame:
    """Compute each match's ``successor``: the best rank within ``radius`` in the next frame, or -1.

    Joining on grid cells limits the candidate pairs to nearby matches.
    """
    cell_size, sources = max(2 * radius, 1), matches
    for axis in "xy":
        cells_sql = f"sequence(floor(({axis} - {radius}) / {cell_size}), floor(({axis} + {radius}) / {cell_size}))"
        sources = sources.selectExpr("*", f"explode({cells_sql}) AS cell_{axis}")
    targets = matches.where("follows").selectExpr(
        *SERIES_KEYS,
        "position - 1 AS position",
        f"floor(x / {cell_size}) AS cell_x",
        f"floor(y / {cell_size}) AS cell_y",
        "struct(rank, x, y) AS target",
    )
    within_radius_sql = f"greatest(abs(target.x - x), abs(target.y - y)) <= {radius}"
    return (
        sources.join(targets, [*SERIES_KEYS, "position", "cell_x", "cell_y"], "left")
        .groupBy(*SERIES_KEYS, "position", "image_id", "rank")
        .agg(
            expr(
                f"coalesce(min(target.rank) FILTER (WHERE {within_radius_sql}), -1) AS successor"
            )
        )
    )


def _group_into_segments(successors: DataFrame, frames_per_leg: int) -> DataFrame:
    """Collect each segment's ``frames`` that have matches, in order. A frame's ``next`` lists successors by rank."""
    return (
        successors.withColumn("leg", expr(f"position div {frames_per_leg}"))
        .repartition(*SERIES_KEYS, "leg")
        .groupBy(*SERIES_KEYS, "leg", "position", "image_id")
        .agg(
            expr("sort_array(collect_list(struct(rank, successor))).successor AS next")
        )
        .groupBy(*SERIES_KEYS, "leg")
        .agg(
            expr(
                "sort_array(collect_list(struct(struct(position, image_id) AS here, next))) AS frames"
            )
        )
    )


def _choice_sql(state: str) -> tuple[str, str]:
    """Build SQL for the rank that a state selects in ``frame`` and for the start of that match's track."""
    return (
        f"greatest({state}.rank, 0)",
        f"if({state}.rank < 0, frame.here, {state}.start)",
    )


def _next_state_sql(state: str) -> str:
    """Build SQL for the state after ``frame``."""
    rank_sql, start_sql = _choice_sql(state)
    return f"struct(frame.next[{rank_sql}] AS rank, {start_sql} AS start)"


def _compute_entry_states(segments: DataFrame) -> DataFrame:
    """Compute the ``entry`` state of every segment that a track may continue into.

    Only segments whose last frame has a successor are considered. Their ``exits[r + 1]`` is their exit
    state, given that segment ``needs`` exits with rank r. Each iteration doubles the lookback distance.
    """
    exits_sql = f"""transform(
        sequence(-1, size(frames[0].next) - 1),
        rank -> aggregate(frames, cast((rank, NULL) AS {STATE_TYPE}), (state, frame) -> {_next_state_sql("state")}))"""
    composed_exits_sql = """CASE
        WHEN earlier IS NULL THEN slice(exits, 1, 1)
        ELSE transform(earlier.exits, state -> struct(
            exits[state.rank + 1].rank AS rank, coalesce(exits[state.rank + 1].start, state.start) AS start)) END"""
    continuing_segments = segments.where("array_max(element_at(frames, -1).next) >= 0")
    transitions = continuing_segments.selectExpr(
        *SERIES_KEYS, "leg", "leg - 1 AS needs", f"{exits_sql} AS exits"
    )
    while transitions.where("needs IS NOT NULL").count():
        predecessors = transitions.selectExpr(
            *SERIES_KEYS, "leg AS needs", "struct(needs, exits) AS earlier"
        )
        composed_transitions = (
            transitions.where("needs IS NOT NULL")
            .join(predecessors, [*SERIES_KEYS, "needs"], "left")
            .selectExpr(
                *SERIES_KEYS, "leg", "earlier.needs", f"{composed_exits_sql} AS exits"
            )
        )
        transitions = checkpoint(
            transitions.where("needs IS NULL").unionByName(composed_transitions)
        )
    return transitions.selectExpr(*SERIES_KEYS, "leg + 1 AS leg", "exits[0] AS entry")


def _trace_tracks(segments: DataFrame) -> DataFrame:
    """Traverse each segment from its ``entry`` to get each frame's selected ``rank``, ``track_start`` and ``step``."""
    rank_sql, start_sql = _choice_sql("walk.state")
    accumulator_type = f"struct<state:{STATE_TYPE},path:array<{CHOICE_TYPE}>>"
    path_sql = f"""aggregate(
        frames,
        cast(((coalesce(entry.rank, -1), entry.start), array()) AS {accumulator_type}),
        (walk, frame) -> struct(
            {_next_state_sql("walk.state")} AS state,
            array_append(walk.path, struct(frame.here AS here, {rank_sql} AS rank, {start_sql} AS start)) AS path)).path"""
    return segments.selectExpr("template_id", f"inline({path_sql})").selectExpr(
        "template_id",
        "here.image_id",
        "rank",
        "start.image_id AS track_start",
        "int(here.position - start.position + 1) AS step",
    )
