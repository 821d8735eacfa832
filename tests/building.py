"""Helpers for building small test inputs."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchscout.functions.images import IMAGE_TYPE
from patchscout.sources.tables import SCHEMAS
from tests.awkward import START_TIME, image_struct, write_rows
from tests.brute_force.basics import Tables


def create_dataframe(spark, rows, schema):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def image_rows(spark, rasters, id_column="image_id"):
    """Create an image DataFrame from byte arrays, with sequential IDs starting at 0."""
    return create_dataframe(
        spark,
        enumerate(map(image_struct, rasters)),
        f"{id_column} bigint, image {IMAGE_TYPE}",
    )


def create_template_df(spark, rasters):
    return image_rows(spark, rasters, "template_id")


def create_pixel_df(spark, lum3):
    """Create a DataFrame with one row per pixel of a single raster."""
    rows = [(0, x, y, int(value)) for (y, x), value in np.ndenumerate(np.asarray(lum3))]
    return create_dataframe(spark, rows, "raster_id bigint, x int, y int, lum3 int")


def pixels_to_matrix(pixels_df):
    """Collect one raster's lum3 values into a row-major matrix. Requires width and height columns."""
    rows = pixels_df.collect()
    values = {(row.x, row.y): row.lum3 for row in rows}
    return (
        [[values[x, y] for x in range(rows[0].width)] for y in range(rows[0].height)]
        if rows
        else []
    )


def make_match_report(report_id, x, y, coefficient=0.9, width=8, height=6, **overrides):
    placement = {
        "image_id": 1,
        "template_id": 1,
        "rotation": 0,
        "scale": 1.0,
        "x": int(x),
        "y": int(y),
    }
    box = {
        "template_width": int(width),
        "template_height": int(height),
        "coefficient": coefficient,
    }
    return {
        "report_id": report_id,
        "camera_id": 1,
        **placement,
        **box,
        "seen_at": START_TIME,
        "received_at": START_TIME,
        **overrides,
    }


def create_tables(folder: Path, **rows_by_table) -> Tables:
    """Write every table to the folder as Parquet. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return Tables(folder)


def write_files_to_folder(rows, folder: Path) -> str:
    """Write each row of a file table to a file in the folder. Rows with null content become directories."""
    folder.mkdir(exist_ok=True)
    for row in rows:
        if row["content"] is None:
            (folder / row["file_name"]).mkdir()
        else:
            (folder / row["file_name"]).write_bytes(row["content"])
    return str(folder)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))
