"""Tables maintained incrementally from a stream of match reports.

Reports may be duplicated or arrive arbitrarily late, and must still be counted exactly once. No watermark
is set, so streaming state grows with the number of keys; use the RocksDB state store on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, unix_micros

from patchscout.functions.scores import is_accepted
from patchscout.functions.times import MICROS_PER_SECOND, time_bucket, utc_hour
from patchscout.operators.joins import covering_ranges
from patchscout.sources.change_log import latest_per_key
from patchscout.sources.storage import checkpoint
from patchscout.streaming.table import StreamedTable, each_once

LATE_AFTER_SECONDS = 600
SIGHTING_GAP_SECONDS = 60
SIGHTING_GAP_MICROS = SIGHTING_GAP_SECONDS * MICROS_PER_SECOND

SERIES_KEYS = ["camera_id", "template_id"]


class HourlyMatches(StreamedTable):
    """Total count, late count and best coefficient of accepted reports, per template and UTC hour of ``seen_at``."""

    schema = "hour_start timestamp, template_id bigint, report_count bigint, late_count bigint, best_coefficient double"
    keys = ("hour_start", "template_id")
    output_mode = "update"

    def prepare(self, reports: DataFrame) -> DataFrame:
        is_late = f"unix_micros(received_at) - unix_micros(seen_at) > {LATE_AFTER_SECONDS * MICROS_PER_SECOND}"
        return (
            reports.where(is_accepted() & col("seen_at").isNotNull())
            .withColumns({"hour_start": utc_hour("seen_at"), "late": expr(is_late)})
            .select("report_id", *self.keys, "late", "coefficient")
            .transform(each_once, "report_id")
            .groupBy(*self.keys)
            .agg(
                count("*").alias("report_count"),
                count_if("late").alias("late_count"),
                F.max("coefficient").alias("best_coefficient"),
            )
        )


class CurrentMatches(StreamedTable):
    """Placements whose latest report is accepted. A newer report updates or retracts an older one."""

    schema = """image_id bigint, template_id bigint, rotation int, scale double, x int, y int,
                report_id bigint, coefficient double, received_at timestamp, withdrawn boolean"""
    keys = ("image_id", "template_id", "rotation", "scale", "x", "y")
    tombstone = "withdrawn"
    output_mode = "update"

    def prepare(self, reports: DataFrame) -> DataFrame:
        report = struct(
            "received_at",
            "report_id",
            "coefficient",
            (~is_accepted()).alias("withdrawn"),
        )
        return (
            reports.groupBy(*self.keys)
            .agg(F.max(report).alias("newest"))
            .select(*self.keys, "newest.*")
        )


class Sightings(StreamedTable):
    """Sessions of reports per camera and template, with at most one minute between consecutive reports.

    Spark's session windows either drop late rows or rewrite every session in every batch. Instead, each
    batch is pre-aggregated into one partial session per minute and merged with nearby stored sessions,
    so each sorted window partition grows with the time span rather than the number of reports.
    """

    schema = """camera_id bigint, template_id bigint, first_seen timestamp, last_seen timestamp,
                report_count bigint, best_coefficient double, absorbed boolean"""
    keys = ("camera_id", "template_id", "first_seen")
    tombstone = "absorbed"

    def prepare(self, reports: DataFrame) -> DataFrame:
        return (
            reports.where(is_accepted())
            .dropna(subset=["camera_id", "seen_at"])
            .select("report_id", *SERIES_KEYS, "seen_at", "coefficient")
            .transform(each_once, "report_id")
        )

    def changes(self, batch: DataFrame, label: str) -> DataFrame:
        partial_sessions = checkpoint(
            batch.groupBy(
                *SERIES_KEYS,
                time_bucket("seen_at", SIGHTING_GAP_SECONDS).alias("minute"),
            ).agg(
                F.min("seen_at").alias("first_seen"),
                F.max("seen_at").alias("last_seen"),
                count("*").alias("report_count"),
                F.max("coefficient").alias("best_coefficient"),
            )
        )
        return _merge_sessions(partial_sessions, self.within_reach(partial_sessions))

    def within_reach(self, partial_sessions: DataFrame) -> DataFrame:
        """Return the stored sessions that could merge with new partial sessions for the same camera and template.

        Reads only the files near the partial sessions' timestamps, so late data does not trigger a scan
        of everything up to the present.
        """
        gap = expr(f"INTERVAL {SIGHTING_GAP_SECONDS} SECONDS")
        since = (F.min("first_seen") - gap).alias("since")
        until = (F.max("last_seen") + gap).alias("until")
        time_bounds = partial_sessions.groupBy(*SERIES_KEYS).agg(since, until)
        _, ranges = covering_ranges(
            partial_sessions.selectExpr(
                "stack(2, unix_micros(first_seen), unix_micros(last_seen))"
            )
        )
        range_predicates = (
            f"last_seen >= timestamp_micros({start - SIGHTING_GAP_MICROS}) "
            f"AND first_seen <= timestamp_micros({end + SIGHTING_GAP_MICROS})"
            for start, end in ranges
        )
        pruned_log = self.log.rows().where(" OR ".join(range_predicates) or "false")

        # A session's time range only grows, so these filters never drop a key's latest row while keeping an older one.
        candidates = (
            pruned_log.join(time_bounds, SERIES_KEYS)
            .where("last_seen >= since AND first_seen <= until")
            .drop("since", "until")
        )
        return latest_per_key(candidates, self.keys).where("NOT absorbed")


def _merge_sessions(
    partial_sessions: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return new and updated sessions, plus ``absorbed`` tombstones for the stored sessions merged into them."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("first_seen", "last_seen")
    max_previous_end = F.max(unix_micros("last_seen")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.unionByName(stored_sessions, allowMissingColumns=True)
        .withColumn(
            "opens", unix_micros("first_seen") - max_previous_end > SIGHTING_GAP_MICROS
        )
        .withColumn("sighting", count_if("opens").over(window))
        .groupBy(*SERIES_KEYS, "sighting")
        .agg(
            F.min("first_seen").alias("start"),
            F.max("last_seen").alias("last_seen"),
            F.sum("report_count").alias("report_count"),
            F.max("best_coefficient").alias("best_coefficient"),
            expr(
                "collect_list(first_seen) FILTER (WHERE minute IS NULL) AS stored_starts"
            ),
            count("minute").alias("new_spells"),
        )
        .where("new_spells > 0")
        .withColumn(
            "first_seen", expr("explode(array_union(array(start), stored_starts))")
        )
        .withColumn("absorbed", expr("first_seen > start"))
        .select(
            *SERIES_KEYS,
            "first_seen",
            "last_seen",
            "report_count",
            "best_coefficient",
            "absorbed",
        )
    )
