"""Price feed monitoring: price move alerts, hourly health metrics and gap detection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.clock import MICROS_PER_HOUR, period_start, utc_date, utc_month
from quotelake.operators.joins import prepare_for_join
from quotelake.operators.series import closes, filter_valid_prices
from quotelake.operators.sliced_windows import SlicedWindow, largest_group, max_before
from quotelake.plans.updates import is_valid_update
from quotelake.runtime import materialize
from quotelake.sources import filesystem
from quotelake.streaming.changes import ChangeTable
from quotelake.streaming.job import StreamJob

_DAY_KEYS = ["ticker", "date"]
_QUOTE_SCHEMA = schemas.schema(
    schemas.schema(update_id=schemas.BIGINT), schemas.SILVER_PRICES
)


def _get_affected_and_base_days(messages: DataFrame) -> DataFrame:
    """Return the days whose alerts may change (``affected``), plus the preceding days needed for base prices."""
    with_offsets = messages.withColumn("offset", F.explode(F.lit([-1, 0, 1])))
    days = with_offsets.groupBy("ticker", F.date_add("date", "offset").alias("date"))
    return days.agg((F.max("offset") >= 0).alias("affected"))


def compute_price_alerts(
    messages: DataFrame, stored_closes: DataFrame, threshold: float = 0.25
) -> DataFrame:
    """Return the messages whose relative price change from the previous day is at least ``threshold``.

    The base price comes from the latest earlier message for the previous day, falling back to the stored
    close. The number of updates per ticker is unbounded, so each day's messages use a sliced window.
    """
    roles = F.array(
        F.struct(F.col("date").alias("base_date"), F.lit(True).alias("is_base")),
        F.struct(
            F.date_sub("date", 1).alias("base_date"), F.lit(False).alias("is_base")
        ),
    )
    # Stored closes are base rows with a null update_id, so they sort before every message.
    stored_bases = stored_closes.withColumns(
        {"base_date": F.col("date"), "is_base": F.lit(True)}
    )
    events = messages.select(
        "update_id", *_DAY_KEYS, "price", F.inline(roles)
    ).unionByName(stored_bases, allowMissingColumns=True)
    window = SlicedWindow(keys=["ticker", "base_date"], order=["update_id"])
    matched = window.add(
        window.cut(events, 2 * largest_group(messages, _DAY_KEYS) + 1),
        known=max_before(F.when(F.col("is_base"), F.struct("update_id", "price"))),
    )
    with_base_price = matched.filter(~F.col("is_base")).withColumn(
        "base_price", F.col("known.price")
    )
    price = F.col("price").cast("double")
    base_price = F.col("base_price").cast("double")
    direction = F.when(price >= (1 + threshold) * base_price, "up").when(
        price <= (1 - threshold) * base_price, "down"
    )
    alerts = with_base_price.select(
        "update_id", *_DAY_KEYS, "price", "base_price", direction.alias("direction")
    )
    return alerts.filter(F.col("direction").isNotNull())


@dataclass(frozen=True)
class PriceAlerts(StreamJob):
    """Maintain price move alerts. A late message can add, update or retract alerts for the following day."""

    stored_prices: DataFrame

    @property
    def messages(self) -> ChangeTable:
        """Deduplicated messages with a non-null date and a positive price."""
        return self.table("messages", _QUOTE_SCHEMA, ["update_id"])

    @property
    def result(self) -> ChangeTable:
        alert_schema = schemas.schema(
            _QUOTE_SCHEMA, base_price=schemas.FLOAT, direction=schemas.STRING
        )
        return self.table("alerts", alert_schema, ["update_id"])

    def reduce(self, prices: DataFrame) -> DataFrame:
        return (
            filter_valid_prices(prices)
            .groupBy("update_id", *_DAY_KEYS)
            .agg(F.max("price").alias("price"))
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.messages.upsert(batch_id, changes)
        days = materialize(
            _get_affected_and_base_days(self.messages.changed_by(batch_id)), "days"
        )
        required_days = days.select(*_DAY_KEYS)
        affected_days = days.filter("affected").select(*_DAY_KEYS)
        messages = materialize(self.messages.read_within(required_days), "messages")
        min_date, max_date = (
            F.lit(date).cast("date")
            for date in days.agg(F.min("date"), F.max("date")).first()
        )
        stored_prices = self.stored_prices.filter(
            F.col("date").between(min_date, max_date)
        ).join(required_days, _DAY_KEYS, "left_semi")
        alerts = compute_price_alerts(messages, closes(stored_prices))
        self.result.replace(
            batch_id,
            alerts.join(affected_days, _DAY_KEYS, "left_semi"),
            within=affected_days,
        )


def compute_hourly_health(messages: DataFrame) -> DataFrame:
    """Aggregate deduplicated messages and their ``deliveries`` into hourly volume, ticker, invalid and late counts."""
    is_late = F.datediff(utc_date(F.col("sent_at")), "date") > 1
    return messages.groupBy("hour_start").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_if(~is_valid_update("price")).alias("unusable"),
        F.count_if(is_late).alias("late"),
    )


class FeedHealth(StreamJob):
    """Maintain exact price feed metrics per UTC hour. Only the hours affected by a batch are recomputed."""

    @property
    def messages(self) -> ChangeTable:
        """Deduplicated messages with their hour and delivery count."""
        message_schema = schemas.schema(
            schemas.PRICE_MESSAGES,
            hour_start=schemas.TIMESTAMP,
            deliveries=schemas.BIGINT,
        )
        return self.table(
            "messages",
            message_schema,
            ["update_id"],
            key="update_id",
            time="hour_start",
        )

    @property
    def result(self) -> ChangeTable:
        count_fields = dict.fromkeys(
            ["deliveries", "messages", "tickers", "unusable", "late"], schemas.BIGINT
        )
        health_schema = schemas.schema(hour_start=schemas.TIMESTAMP, **count_fields)
        return self.table(
            "health", health_schema, ["hour_start"], key="hour_start", time="hour_start"
        )

    def reduce(self, prices: DataFrame) -> DataFrame:
        delivery_counts = prices.groupBy(*schemas.PRICE_MESSAGES.names).agg(
            F.count("*").alias("deliveries")
        )
        return delivery_counts.withColumn(
            "hour_start", period_start(F.col("sent_at"), 1)
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.messages.upsert(batch_id, changes)
        affected_hours = (
            self.messages.changed_by(batch_id).select("hour_start").distinct()
        )
        min_hour_micros = F.lit(
            affected_hours.agg(F.unix_micros(F.min("hour_start"))).first()[0]
        ).cast("bigint")
        messages = self.messages.read_within(
            prepare_for_join(affected_hours),
            F.col("sent_at") >= F.timestamp_micros(min_hour_micros),
        )
        self.result.upsert(batch_id, compute_hourly_health(messages))


@dataclass(frozen=True)
class FeedSilences(StreamJob):
    """Detect gaps longer than ``hours`` in each ticker's messages. An ongoing gap has a null end time.

    Such a gap cannot fit within a period of ``hours``, so the state only needs each ticker's first
    and last event time per period, regardless of message volume.
    """

    hours: int = 72

    @property
    def activity(self) -> ChangeTable:
        """First and last event time per ticker and period, in epoch microseconds."""
        key_schema = schemas.schema(ticker=schemas.STRING, period=schemas.TIMESTAMP)
        activity_schema = schemas.schema(
            key_schema, first_seen=schemas.BIGINT, last_seen=schemas.BIGINT
        )
        return self.table("activity", activity_schema, key_schema.names, time="period")

    @property
    def result(self) -> ChangeTable:
        gap_schema = schemas.schema(
            ticker=schemas.STRING,
            silent_from=schemas.TIMESTAMP,
            resumed_at=schemas.TIMESTAMP,
        )
        table_schema = schemas.schema(gap_schema, period=schemas.TIMESTAMP)
        return self.table(
            "silences",
            table_schema,
            ["ticker", "period"],
            time="period",
            hidden=["period"],
        )

    def reduce(self, prices: DataFrame) -> DataFrame:
        periods = prices.groupBy(
            "ticker", period_start(F.col("sent_at"), self.hours).alias("period")
        )
        sent_at_micros = F.unix_micros("sent_at")
        return periods.agg(
            F.min(sent_at_micros).alias("first_seen"),
            F.max(sent_at_micros).alias("last_seen"),
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.activity.upsert(batch_id, changes)
        last_seen = F.col("last_seen")
        threshold_micros = self.hours * MICROS_PER_HOUR
        batch_max_time = (
            self.activity.changed_by(batch_id).agg(F.max(last_seen)).first()[0]
        )
        previous_time, current_time = self._advance_clock(batch_id, batch_max_time)
        if current_time is None:
            return
        # Periods outside this batch may also start a gap if event time has just passed their gap threshold.
        # A numeric range predicate lets Parquet statistics skip most of the data in those months.
        start = (
            current_time if previous_time is None else previous_time
        ) - threshold_micros
        end = current_time - threshold_micros
        is_newly_expired = (last_seen >= start) & (last_seen < end)
        expired_periods = self.activity.versions_in(
            utc_month(start - threshold_micros), utc_month(end)
        ).filter(is_newly_expired)
        candidate_periods = self.activity.read_around(
            batch_id, reach=1, also=expired_periods.select("ticker", "period")
        )

        window = Window.partitionBy("ticker").orderBy("period")
        is_affected = (
            F.col("changed") | is_newly_expired | F.lead("changed").over(window)
        )
        candidate_gaps = candidate_periods.withColumns(
            {"resumed": F.lead("first_seen").over(window), "affected": is_affected}
        )
        candidate_gaps = materialize(candidate_gaps.filter("affected"), "gaps")
        gaps = candidate_gaps.filter(
            self._is_silence(last_seen, F.coalesce("resumed", F.lit(current_time)))
        ).withColumns(
            {
                "silent_from": F.timestamp_micros(last_seen),
                "resumed_at": F.timestamp_micros("resumed"),
            }
        )
        self.result.replace(
            batch_id, gaps, within=candidate_gaps.select("ticker", "period")
        )

    def _advance_clock(
        self, batch_id: int, batch_max_time: int | None
    ) -> tuple[int | None, int | None]:
        """Persist the maximum event time and return its values before and after the batch (None until the first event)."""
        stored_time = filesystem.read_metadata_file(
            self.spark, f"{self.folder}/clock/{(batch_id - 1) % 2}"
        )
        previous_time = int(stored_time) if stored_time else None
        current_time = max(
            (
                timestamp
                for timestamp in (previous_time, batch_max_time)
                if timestamp is not None
            ),
            default=None,
        )
        filesystem.write_note(
            self.spark,
            f"{self.folder}/clock/{batch_id % 2}",
            "" if current_time is None else str(current_time),
        )
        return previous_time, current_time

    def _is_silence(self, start: Column, end: Column) -> Column:
        return end - start > self.hours * MICROS_PER_HOUR
