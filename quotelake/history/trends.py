"""Stitch trend uploads, each normalized to its own peak, into a single time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import safe_divide
from quotelake.operators.series import drop_null_dates
from quotelake.operators.sliced_windows import (
    SLICE_COLUMN,
    SlicedWindow,
    min_after,
    product_after,
    sum_after,
)
from quotelake.operators.uploads import keep_first_line_per_date, parse_trend_lines
from quotelake.runtime import materialize

_UPLOAD_KEYS = ["file_name", "upload_id"]


def _compute_scale_factors(weekly_trends: DataFrame) -> DataFrame:
    """Compute the factor that rescales each upload to its file's latest, if a chain of overlapping weeks links them."""
    upload_window = SlicedWindow(keys=["file_name"], order=["upload_id"])
    uploads = upload_window.add(
        upload_window.cut(weekly_trends.select(*_UPLOAD_KEYS).distinct()),
        next_upload_id=min_after(F.col("upload_id")),
    )
    next_trends = weekly_trends.select(
        "file_name",
        F.col("upload_id").alias("next_upload_id"),
        "date",
        F.col("g_trend").alias("next_trend"),
    )
    overlap = weekly_trends.join(uploads, _UPLOAD_KEYS).join(
        next_trends, ["file_name", "next_upload_id", "date"], "left"
    )
    overlap_trend = F.when(F.col("next_trend").isNotNull(), F.col("g_trend"))
    ratio = F.when(F.max("next_upload_id").isNull(), 1.0).otherwise(
        safe_divide(F.sum("next_trend"), F.sum(overlap_trend))
    )
    ratios = overlap.groupBy(*_UPLOAD_KEYS, SLICE_COLUMN).agg(ratio.alias("step"))
    cumulative_ratios = upload_window.add(
        ratios,
        later_steps=product_after(F.col("step")),
        later_breaks=sum_after(F.col("step").isNull().cast("int")),
    )
    linked_uploads = cumulative_ratios.filter(
        F.col("step").isNotNull() & (F.col("later_breaks") == 0)
    )
    return linked_uploads.select(
        *_UPLOAD_KEYS, (F.col("step") * F.col("later_steps")).alias("factor")
    )


def stitch_uploads(lines: DataFrame) -> DataFrame:
    """Return each week's most recently uploaded interest value, rescaled to the file's latest upload.

    Consecutive uploads are scaled by the ratio of their sums over overlapping weeks. If they do not overlap, the
    ratio is undefined and all uploads before the gap are dropped. Zeros carry no scale information and are ignored.
    """
    valid_lines = drop_null_dates(parse_trend_lines(lines)).filter(F.col("g_trend") > 0)
    weekly_trends = materialize(
        keep_first_line_per_date(valid_lines, _UPLOAD_KEYS, ["g_trend"]), "weeks"
    )
    latest_trends = weekly_trends.groupBy("file_name", "date").agg(
        F.max("upload_id").alias("upload_id"),
        F.max_by("g_trend", "upload_id").alias("g_trend"),
    )
    return latest_trends.join(
        _compute_scale_factors(weekly_trends), _UPLOAD_KEYS
    ).select(
        "file_name",
        "date",
        "upload_id",
        (F.col("g_trend") * F.col("factor")).alias("interest"),
    )
