"""Diffs and revision history across price file uploads.

A rolling export can have any number of uploads, so the previous and next uploads are found with a
``SlicedWindow``, which splits a window partition (a file, or one date of it) that is too large for one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.series import drop_null_dates
from quotelake.operators.sliced_windows import (
    SlicedWindow,
    largest_group,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from quotelake.operators.uploads import (
    filter_latest_upload,
    keep_first_line_per_date,
    parse_price_lines,
)

_UPLOAD_KEYS = ["file_name", "upload_id"]


def _prices_per_upload(bronze_df: DataFrame) -> DataFrame:
    """Parse and deduplicate prices by upload and date, keeping the first line. Null dates form a single group."""
    return keep_first_line_per_date(
        parse_price_lines(bronze_df), _UPLOAD_KEYS, ["price"]
    )


def upload_diff(bronze_df: DataFrame) -> DataFrame:
    """Count the dates each upload added, removed, changed and left unchanged relative to the file's previous upload."""
    file_window = SlicedWindow(keys=["file_name"], order=["upload_id"])
    adjacent_uploads = file_window.add(
        file_window.cut(bronze_df.select(*_UPLOAD_KEYS).distinct()),
        previous_upload_id=max_before(F.col("upload_id")),
        next_upload_id=min_after(F.col("upload_id")),
    )
    # Each price is compared twice: as the new value for its own upload and as the old value for the next.
    diff_sides = F.array(
        F.struct(F.col("upload_id"), F.lit(True).alias("is_new")),
        F.struct(
            F.col("next_upload_id").alias("upload_id"), F.lit(False).alias("is_new")
        ),
    )
    comparison_df = (
        _prices_per_upload(bronze_df)
        .join(adjacent_uploads, _UPLOAD_KEYS)
        .select(
            "file_name", "previous_upload_id", "date", "price", F.inline(diff_sides)
        )
        .filter(F.col("upload_id").isNotNull())
    )
    is_new = F.col("is_new")
    daily_diffs = comparison_df.groupBy(*_UPLOAD_KEYS, "date").agg(
        F.max(F.when(is_new, F.col("previous_upload_id"))).alias("previous_upload_id"),
        F.bool_or(is_new & F.col("date").isNotNull()).alias("in_new"),
        F.bool_or(~is_new & F.col("date").isNotNull()).alias("in_old"),
        F.max(F.when(is_new, F.col("price")))
        .eqNullSafe(F.max(F.when(~is_new, F.col("price"))))
        .alias("same"),
    )
    in_new = F.col("in_new")
    in_old = F.col("in_old")
    same_price = F.col("same")
    return daily_diffs.groupBy(*_UPLOAD_KEYS).agg(
        F.max("previous_upload_id").alias("previous_upload_id"),
        F.count_if(in_new & ~in_old).alias("added"),
        F.count_if(in_old & ~in_new).alias("removed"),
        F.count_if(in_new & in_old & ~same_price).alias("changed"),
        F.count_if(in_new & in_old & same_price).alias("unchanged"),
    )


def build_revision_history(bronze_df: DataFrame) -> DataFrame:
    """Return one row per version of each daily price, with its upload ID range (end exclusive) and upload count.

    An upload that omits the date neither closes nor opens a version.
    """
    file_date_window = SlicedWindow(keys=["file_name", "date"], order=["upload_id"])
    max_uploads = largest_group(
        bronze_df.select(*_UPLOAD_KEYS).distinct(), ["file_name"]
    )
    windowed_df = file_date_window.add(
        file_date_window.cut(
            drop_null_dates(_prices_per_upload(bronze_df)), max_uploads
        ),
        previous=max_before(F.struct("upload_id", "price")),
        later_uploads=sum_after(F.lit(1)),
    )
    version_starts = windowed_df.filter(
        F.col("previous").isNull() | ~F.col("price").eqNullSafe(F.col("previous.price"))
    )
    versions = file_date_window.add(
        version_starts.drop("previous"),
        earlier_versions=sum_before(F.lit(1)),
        following=min_after(F.struct("upload_id", "later_uploads")),
    )
    return versions.select(
        "file_name",
        "date",
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        "price",
        F.col("upload_id").alias("from_upload_id"),
        F.col("following.upload_id").alias("to_upload_id"),
        (
            F.col("later_uploads") - F.coalesce("following.later_uploads", F.lit(-1))
        ).alias("uploads"),
    )


def get_prices_as_of(bronze_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each file's prices as known just before ``as_of`` alongside its current prices, without filling gaps."""

    def get_latest_prices(uploads_df: DataFrame, output_col: str) -> DataFrame:
        daily_prices = keep_first_line_per_date(
            parse_price_lines(filter_latest_upload(uploads_df)),
            ["file_name"],
            ["price"],
        )
        return drop_null_dates(daily_prices).withColumnRenamed("price", output_col)

    as_of_prices = get_latest_prices(
        bronze_df.filter(F.col("uploaded_at") < F.lit(as_of)), "price_then"
    )
    joined_df = as_of_prices.join(
        get_latest_prices(bronze_df, "price_now"), ["file_name", "date"], "left"
    )
    return joined_df.withColumn(
        "restated", ~F.col("price_then").eqNullSafe(F.col("price_now"))
    )
