"""Run the full pipeline (clear, validate, silver, gold, publish) for all or selected tickers in one application.

Every step is idempotent and is marked as finished only after its output is complete. Restarting
an interrupted run with the same run number therefore resumes at the first unfinished step.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.series import union_series
from quotelake.operators.uploads import (
    aggregate_price_days,
    join_days_to_tickers,
    aggregate_trend_days,
)
from quotelake.plans import gold, silver
from quotelake.plans.lake import Lake
from quotelake.plans.validation import (
    mark_truncated_as_failed,
    filter_valid_tickers,
    validate_tickers,
    exclude_failed_tickers,
    exclude_unreadable_files,
)
from quotelake.runtime import cached, run_concurrently, create_empty_df
from quotelake.sources import filesystem, sizing
from quotelake.sources.bronze import BronzeTables
from quotelake.sources.layers import Layer, to_keys_df
from quotelake.sources.tables import read_table
from quotelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

type Tickers = DataFrame | Sequence[str]


class Uploads(Protocol):
    """The source of a run's input files: a ``RawLayer``, an ``UploadArchive`` or ``BronzeTables``."""

    def price_and_trend_lines(self, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the lines of the current price and trend files referenced by the manifest."""


@dataclass(frozen=True)
class RunInputs:
    """The manifest and the lines of its current price and trend files."""

    manifest: DataFrame
    price_lines: DataFrame
    trend_lines: DataFrame

    @classmethod
    def read(cls, manifest: DataFrame, source: Uploads) -> RunInputs:
        """Read only the files referenced by the manifest, so a smaller manifest gives a faster run."""
        return cls(manifest, *source.price_and_trend_lines(manifest))

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> RunInputs:
        """Read the inputs from the manifest and bronze tables in a data folder."""
        return cls.read(
            read_table(spark, data_dir, "ticker_manifest"),
            BronzeTables.of_folder(spark, data_dir),
        )


def get_last_run_no(lake: Lake) -> int:
    """Return the number of the latest run started on the lake, or 0 if there is none."""
    return max(
        (
            int(name)
            for name in filesystem.list_entry_names(lake.spark, lake.runs_root)
            if name.isdigit()
        ),
        default=0,
    )


def read_latest_status(lake: Lake, before: int | None = None) -> DataFrame:
    """Read the latest recorded status, optionally from runs prior to run ``before``. Empty if none was recorded."""
    for run_no in range(get_last_run_no(lake) if before is None else before - 1, 0, -1):
        if "silver" in (run := MarketRun(lake, None, run_no)).finished_steps():
            return run.status()
    return create_empty_df(lake.spark, schemas.STATUS)


@dataclass(frozen=True)
class MarketRun:
    """A pipeline run on a lake, identified by ``run_no``. Without a warehouse it only rebuilds silver and gold.

    A ticker with invalid input is marked as failed and keeps its previously published rows. Gold is built and published
    in ``waves`` batches of tickers, ideally a power of two; more batches lose less work if a long run is interrupted.
    If ``max_lost_percent`` is set, a ticker also fails when its files lack more than that share of its published days.
    """

    lake: Lake
    warehouse: Warehouse | None
    run_no: int
    waves: int = 1
    max_lost_percent: float | None = None

    def __post_init__(self) -> None:
        if self.run_no < 1 or self.waves < 1:
            raise ValueError("Runs are numbered from 1, and need at least one wave.")
        if self.max_lost_percent is not None and (
            self.warehouse is None or self.max_lost_percent < 0
        ):
            raise ValueError(
                "A limit on lost days needs a warehouse to compare with, and can't be negative."
            )

    def execute(self, inputs: RunInputs, stop_after: str | None = None) -> list[str]:
        """Execute the unfinished steps, up to and including ``stop_after`` if given, and return their names."""
        spark = self.lake.spark
        if get_last_run_no(self.lake) > self.run_no:
            raise ValueError(
                f"Run {self.run_no} can't go on: a later run has replaced its silver and gold."
            )
        filesystem.make_folder(spark, self._record)
        already_finished = self.finished_steps()
        executed = []
        for name, step in self._steps(inputs):
            if name not in already_finished:
                step()
                filesystem.write_note(spark, f"{self._record}/finished/{name}")
                log.info("Run %d finished step %s", self.run_no, name)
                executed.append(name)
            if name == stop_after:
                break
        return executed

    def finished_steps(self) -> list[str]:
        """Return the names of the steps whose output is complete."""
        return filesystem.list_entry_names(self.lake.spark, f"{self._record}/finished")

    def status(self) -> DataFrame:
        """Read each ticker's recorded status and failure reason."""
        if not (
            name := filesystem.read_metadata_file(
                self.lake.spark, f"{self._record}/status"
            )
        ):
            raise FileNotFoundError(f"Run {self.run_no} has recorded no status.")
        return self.lake.spark.read.schema(schemas.STATUS).parquet(
            f"{self._record}/{name}"
        )

    @property
    def _record(self) -> str:
        return f"{self.lake.runs_root}/{self.run_no}"

    def _steps(self, inputs: RunInputs) -> Iterator[tuple[str, Callable[[], None]]]:
        yield "silver", partial(self._load_silver, inputs)
        for wave in range(self.waves):
            yield f"gold-{wave + 1}-of-{self.waves}", partial(self._load_gold, wave)
            if self.warehouse is not None:
                yield f"publish-{wave + 1}-of-{self.waves}", partial(
                    self._publish, wave
                )

    def _load_silver(self, inputs: RunInputs) -> None:
        self.lake.clear()
        self._replace_silver(inputs, create_empty_df(self.lake.spark, schemas.STATUS))

    def _replace_silver(self, inputs: RunInputs, retained_status: DataFrame) -> None:
        """Validate and clean the files of the manifest's tickers, parsing each line only once for both steps."""
        manifest, lake = inputs.manifest, self.lake

        def load_layer(
            layer: Layer,
            name_column: str,
            days: DataFrame,
            clean: Callable[[DataFrame], DataFrame],
        ) -> None:
            layer = layer.sized_for(days.count() * sizing.ROW_BYTES)
            rows = clean(
                layer.clustered(
                    join_days_to_tickers(
                        manifest, name_column, exclude_unreadable_files(days)
                    )
                )
            )
            layer.replace_tickers(rows, manifest.select("ticker"))

        price_layer = silver.with_missing_flag(lake.silver_prices)
        with (
            sizing.limit_task_size(
                lake.spark,
                sum(map(sizing.work_bytes, (inputs.price_lines, inputs.trend_lines))),
            ),
            cached(aggregate_price_days(inputs.price_lines)) as prices,
            cached(aggregate_trend_days(inputs.trend_lines)) as trends,
        ):
            run_concurrently(
                lake.spark,
                partial(
                    load_layer,
                    price_layer,
                    "hist_file",
                    prices,
                    silver.clean_and_mark_prices,
                ),
                partial(
                    load_layer,
                    lake.silver_trends,
                    "trend_file",
                    trends,
                    silver.clean_trends,
                ),
                lambda: self._record_status(
                    self._validated(manifest, prices, trends).unionByName(
                        retained_status
                    )
                ),
            )

    def _validated(
        self, manifest: DataFrame, prices: DataFrame, trends: DataFrame
    ) -> DataFrame:
        status = validate_tickers(manifest, prices, trends)
        if self.max_lost_percent is None:
            return status
        incoming_days = union_series(
            join_days_to_tickers(manifest, "hist_file", prices),
            join_days_to_tickers(manifest, "trend_file", trends),
        )
        return mark_truncated_as_failed(
            status,
            incoming_days,
            self.warehouse.published_days(manifest),
            self.max_lost_percent,
        )

    def _record_status(self, status: DataFrame) -> None:
        name = filesystem.generate_owned_name(self._record, "status")
        path = f"{self._record}/{name}"
        status.write.parquet(path)
        filesystem.write_note(self.lake.spark, f"{self._record}/status", name)
        failure_counts = dict(
            self.status()
            .filter(F.col("status") == "failed")
            .groupBy("reason")
            .count()
            .collect()
        )
        if failure_counts:
            log.warning(
                "Run %d goes on without these tickers: %s. They are listed in %s",
                self.run_no,
                failure_counts,
                path,
            )

    def _load_gold(self, wave: int) -> None:
        target = self.lake.gold_sized_for_silver()
        status = self.status()
        prices, trends = (
            layer.read_share(wave, self.waves) for layer in self.lake.silver
        )
        tickers = status.filter(target.bucket(self.waves) == wave).select("ticker")
        with sizing.limit_task_size(
            self.lake.spark, sizing.work_bytes(prices) + sizing.work_bytes(trends)
        ):
            target.replace_tickers(
                filter_valid_tickers(
                    gold.build_from_silver(prices, trends, target), status
                ),
                tickers,
            )

    def _publish(self, wave: int) -> None:
        rows = self.lake.gold.read_share(wave, self.waves)
        with sizing.limit_task_size(
            self.lake.spark,
            sizing.work_bytes(rows) + self.warehouse.layer.current().size,
        ):
            self.warehouse.publish(rows, self.run_no)


class Rerun(MarketRun):
    """A partial run that reprocesses only the tickers in its manifest, for example after their files were corrected.

    No layer is cleared. The tickers' silver, gold and status are overwritten, even if the result is empty, as are the
    published rows of those that succeed. All other tickers are unaffected, even if they share a file that has changed.
    """

    def _steps(self, inputs: RunInputs) -> Iterator[tuple[str, Callable[[], None]]]:
        tickers = inputs.manifest.select("ticker")
        retained_status = read_latest_status(self.lake, before=self.run_no).join(
            tickers, "ticker", "left_anti"
        )
        yield "silver", partial(self._replace_silver, inputs, retained_status)
        yield "gold", partial(rebuild_gold, self.lake, tickers)
        if self.warehouse is not None:
            yield "publish", partial(republish, self.lake, self.warehouse, tickers)


def rerun(
    lake: Lake,
    warehouse: Warehouse | None,
    manifest: DataFrame,
    source: Uploads,
    tickers: Tickers,
    stop_after: str | None = None,
) -> Rerun:
    """Reprocess the given manifest ``tickers`` through all stages as a new ``Rerun``, reading only their files."""
    filtered_manifest = manifest.join(
        to_keys_df(lake.spark, tickers), "ticker", "left_semi"
    )
    run = Rerun(lake, warehouse, get_last_run_no(lake) + 1)
    run.execute(RunInputs.read(filtered_manifest, source), stop_after)
    return run


def rebuild_silver(
    lake: Lake, manifest: DataFrame, source: Uploads, tickers: Tickers
) -> Rerun:
    """Run only the silver stage, replacing the silver rows and status of ``tickers``."""
    return rerun(lake, None, manifest, source, tickers, stop_after="silver")


def rebuild_gold(lake: Lake, tickers: Tickers) -> None:
    """Run only the gold stage, rebuilding ``tickers`` from silver. Failed tickers are left with no gold rows."""
    ticker_keys = to_keys_df(lake.spark, tickers)
    target = lake.gold_sized_for_silver()
    prices, trends = (
        layer.read_matching(
            exclude_failed_tickers(ticker_keys, read_latest_status(lake))
        )
        for layer in lake.silver
    )
    target.replace_tickers(gold.build_from_silver(prices, trends, target), ticker_keys)


def republish(lake: Lake, warehouse: Warehouse, tickers: Tickers) -> None:
    """Run only the publish stage for ``tickers``. Those without gold rows keep their previously published rows."""
    valid_tickers = exclude_failed_tickers(
        to_keys_df(lake.spark, tickers), read_latest_status(lake)
    )
    warehouse.publish(
        lake.gold.read_matching(valid_tickers), max(get_last_run_no(lake), 1)
    )


def refresh(lake: Lake, inputs: RunInputs) -> None:
    """Fully refresh silver and gold from the raw data as a new run, discarding their previous contents."""
    MarketRun(lake, None, get_last_run_no(lake) + 1).execute(inputs)
