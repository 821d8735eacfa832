"""Process a stream of search requests, which may arrive before or after their images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchscout.functions.images import IMAGE_TYPE, is_valid
from patchscout.operators.images import REGION_COLUMNS
from patchscout.operators.joins import filter_by_ids
from patchscout.operators.placements import PAIR_KEYS
from patchscout.operators.requests import best_in_region
from patchscout.sources.change_log import ChangeLog
from patchscout.sources.storage import checkpoint
from patchscout.streaming.table import StreamedTable, each_once, log_input_batch

ARRIVALS_SCHEMA = f"""request_id bigint, image_id bigint, template_id bigint,
                      x_min int, x_max int, y_min int, y_max int, image {IMAGE_TYPE}"""


class RequestAnswers(StreamedTable):
    """The highest-scoring anchor in each request's region, appended once both the request and its image have arrived.

    A stream-stream join would keep every image's pixels in the state store and cause skew by sending all
    requests for a hot image to one task. Instead, the state holds only IDs for deduplication. Inputs are
    buffered in a Parquet log and joined by the salted batch operator.
    """

    schema = "request_id bigint, image_id bigint, template_id bigint, x int, y int, coef double"

    def __init__(self, spark: SparkSession, location: str, templates: DataFrame):
        super().__init__(spark, location)
        self.templates = templates
        self.arrivals = ChangeLog(
            spark, f"{self.location}/arrivals", ARRIVALS_SCHEMA, order=["image_id"]
        )

    def prepare(self, requests: DataFrame, images: DataFrame) -> DataFrame:
        valid_requests = requests.dropna(subset=PAIR_KEYS).select(
            "request_id", *PAIR_KEYS, *REGION_COLUMNS
        )
        valid_images = images.where(is_valid()).select("image_id", "image")
        return each_once(
            valid_requests.unionByName(valid_images, allowMissingColumns=True),
            "request_id",
            "image_id",
        )

    def changes(self, batch: DataFrame, label: str) -> DataFrame:
        new_requests, new_images = _split_requests_and_images(
            log_input_batch(self.arrivals, batch, label)
        )
        requests, images = _split_requests_and_images(self.arrivals.rows())
        pending_requests = checkpoint(
            new_requests.unionByName(filter_by_ids(requests, new_images, "image_id"))
        )
        return best_in_region(
            pending_requests,
            filter_by_ids(images, pending_requests, "image_id"),
            self.templates,
        )

    def compact(self) -> None:
        """Compact the table and, if every logged batch has been processed, the arrivals log.

        The compacted arrivals log is sorted by image and retains all images plus the requests still waiting for one.
        """
        super().compact()
        input_labels, output_labels = (
            {commit.label for commit in log.output.commits()}
            for log in (self.arrivals, self.log)
        )
        if input_labels <= output_labels:
            requests, images = _split_requests_and_images(
                self.arrivals.rows().drop("commit")
            )
            snapshot = requests.join(images, "image_id", "left_anti").unionByName(
                images, allowMissingColumns=True
            )
            self.arrivals.compact(snapshot.repartitionByRange("image_id", "request_id"))


def _split_requests_and_images(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    requests = arrivals.where("request_id IS NOT NULL")
    images = arrivals.where("request_id IS NULL")
    return requests.drop("image"), images.select("image_id", "image")
