"""An incrementally updated table of matches for the latest image of each origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from patchscout.operators.bank import TemplateBank
from patchscout.operators.joins import filter_by_ids
from patchscout.operators.matching import find_matches
from patchscout.sources.change_log import ChangeLog
from patchscout.sources.storage import checkpoint

VERSION_COLUMNS = ["origin", "arrived_at", "image_id"]
ORIGIN_HASH = "xxhash64(origin) AS origin_hash"
SCHEMA = """origin string, origin_hash bigint, arrived_at timestamp, image_id bigint,
            template_id bigint, rotation int, scale double, x int, y int, coef double"""


class MatchTable:
    """Matches for each origin's latest image by ``arrived_at``, with ties broken by the highest ``image_id``.

    Each image that becomes current is logged with its matches and a version marker row with a null
    ``template_id``. The marker supersedes the previous image's matches, even if the new image has no
    matches or is invalid. Batches may arrive out of order and be replayed.
    """

    def __init__(self, spark: SparkSession, location: str, bank: TemplateBank):
        self.log = ChangeLog(spark, location, SCHEMA, order=["origin_hash"])
        self.bank = bank

    def _versions(self) -> DataFrame:
        return (
            self.log.rows()
            .where("template_id IS NULL")
            .selectExpr(*VERSION_COLUMNS, "origin_hash", "true AS stored")
        )

    def upsert(self, images: DataFrame) -> None:
        """Upsert a batch of images, looking up only the affected origins and searching only new latest versions."""
        incoming_images = images.select(
            "image.origin", "arrived_at", "image_id", "image"
        ).where("origin IS NOT NULL")
        incoming_versions = incoming_images.selectExpr(
            *VERSION_COLUMNS, ORIGIN_HASH, "false AS stored"
        )
        versions = incoming_versions.unionByName(
            filter_by_ids(self._versions(), incoming_versions, "origin_hash")
        )
        updates = checkpoint(
            _get_latest_versions(versions)
            .where("NOT stored")
            .selectExpr(*VERSION_COLUMNS, ORIGIN_HASH)
        )
        if not updates.isEmpty():
            matches = find_matches(
                filter_by_ids(incoming_images, updates, "image_id"), self.bank
            )
            matches = matches.drop("template_width", "template_height", "used_pixels")
            self.log.append(matches.unionByName(updates, allowMissingColumns=True))

    def _live_rows(self) -> DataFrame:
        return (
            self.log.rows()
            .join(_get_latest_versions(self._versions()), "image_id", "left_semi")
            .drop("commit")
        )

    def read(self) -> DataFrame:
        """Return the current matches."""
        return self._live_rows().where("template_id IS NOT NULL").drop("arrived_at")

    def compact(self) -> None:
        """Compact the change log into a single commit, dropping superseded matches."""
        self.log.compact(self._live_rows())


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max(struct("arrived_at", "image_id", "stored")).alias("newest")
    return versions.groupBy("origin").agg(latest_version).select("origin", "newest.*")
