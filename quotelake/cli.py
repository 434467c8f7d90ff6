"""The command line: ``python -m quotelake --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.analytics import queries as analytics
from quotelake.history import queries as history
from quotelake.models import queries as models
from quotelake.operators.uploads import filter_latest_upload
from quotelake.plans import exports, gold, reconcile, run, steps, updates
from quotelake.plans import queries as plans
from quotelake.plans.availability import availability, release_changes
from quotelake.plans.identify import identify_files
from quotelake.plans.ingest import ingest
from quotelake.plans.lake import Lake
from quotelake.plans.retention import expire_uploads
from quotelake.plans.validation import exclude_failed_tickers
from quotelake.quality import queries as quality
from quotelake.runtime import build_session
from quotelake.sources.bronze import BronzeTables, UploadArchive
from quotelake.sources.compaction import compact
from quotelake.sources.layers import Layer
from quotelake.sources.manifest import checked, create_manifest, read_manifest
from quotelake.sources.raw import RawLayer, read_landing_folder
from quotelake.sources.tables import read_prices, read_table, with_date_column
from quotelake.sources.warehouse import Warehouse
from quotelake.streaming import layers, monitoring
from quotelake.streaming.job import read_feed

# Each streaming job with the feeds that it reads.
_STREAMS = {
    "silver": (layers.SilverPrices, ["bronze_prices"]),
    "prices": (layers.CurrentPrices, ["price_updates"]),
    "gold": (layers.GoldSeries, ["price_updates", "trend_updates"]),
    "interest": (layers.PricesWithInterest, ["price_updates", "trend_updates"]),
    "alerts": (monitoring.PriceAlerts, ["price_updates"]),
    "health": (monitoring.FeedHealth, ["price_updates"]),
    "silences": (monitoring.FeedSilences, ["price_updates"]),
}


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function that runs over a data folder, by name."""
    return {
        name: function
        for module in (plans, steps, history, quality, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return checked(
        read_manifest(spark, args.manifest)
        if args.manifest
        else create_manifest(spark, args.ticker)
    )


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse | None:
    return Warehouse(spark, args.warehouse, args.table) if args.warehouse else None


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upload the CSV files of a landing folder to the raw layer."""
    receipt = ingest(
        read_landing_folder(spark, args.landing), RawLayer(spark, args.raw)
    )
    totals = [F.sum(name).alias(name) for name in ("size_bytes", "data_lines")]
    receipt.agg(
        F.count("*").alias("files"), *totals, F.count("fault").alias("unreadable")
    ).show()
    if args.identify:
        known = filter_latest_upload(read_table(spark, args.identify, "bronze_prices"))
        names = receipt.filter(F.col("fault").isNull()).select("file_name")
        identify_files(RawLayer(spark, args.raw), names, known).orderBy(
            "file_path"
        ).show(args.rows, truncate=False)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the uploads in a data folder's bronze tables to an archive."""
    UploadArchive(spark, args.archive).add(BronzeTables.of_folder(spark, args.data))


def _uploads(spark: SparkSession, args: argparse.Namespace) -> run.Uploads:
    if args.bronze:
        return BronzeTables.of_folder(spark, args.bronze)
    return RawLayer(spark, args.raw) if args.raw else UploadArchive(spark, args.archive)


def _select_tickers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    manifest = _load_manifest(spark, args)
    if args.tickers:
        manifest = manifest.filter(F.col("ticker").isin(args.tickers))
    if args.failed:
        failed = run.read_latest_status(
            Lake.under(spark, args.lake), args.run_no
        ).filter(F.col("status") == "failed")
        manifest = manifest.join(failed, "ticker", "left_semi")
    return manifest


def _execute_run(
    kind: type[run.MarketRun],
    manifest: DataFrame,
    args: argparse.Namespace,
    last: str | None = None,
) -> None:
    spark = manifest.sparkSession
    lake = Lake.under(spark, args.lake)
    run_no = args.run_no or run.get_last_run_no(lake) + 1
    started = kind(
        lake, _get_warehouse(spark, args), run_no, args.waves, args.max_lost_percent
    )
    started.execute(
        run.RunInputs.read(manifest, _uploads(spark, args)), stop_after=last
    )
    started.status().groupBy("status", "reason").count().orderBy(
        "status", "reason"
    ).show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver and gold, and publish them if a warehouse is given."""
    _execute_run(run.MarketRun, _load_manifest(spark, args), args)


def _rerun(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and publish some tickers, and leave all others as they are."""
    _execute_run(run.Rerun, _select_tickers(spark, args), args)


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the first stage alone: replace the silver and the status of some tickers."""
    _execute_run(run.Rerun, _select_tickers(spark, args), args, last="silver")


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the second stage alone, for all tickers or chosen ones, in the lake or into a new folder."""
    lake = Lake.under(spark, args.lake)
    prices, trends = (layer.read(args.tickers) for layer in lake.silver)
    if not args.out:
        known = [
            rows.select("ticker")
            for rows in (prices, trends, run.read_latest_status(lake))
        ]
        run.rebuild_gold(
            lake, args.tickers or known[0].union(known[1]).union(known[2]).distinct()
        )
        return
    target = replace(
        lake.gold if args.tickers else lake.gold_sized_for_silver(), path=args.out
    )
    rows = exclude_failed_tickers(
        gold.build_from_silver(prices, trends, target), run.read_latest_status(lake)
    )
    if args.folder_per_ticker:
        exports.export_ticker_folders(rows, args.out)
    else:
        target.create(rows)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the third stage alone: publish a lake's gold, or the gold files below a folder, as a new release."""
    warehouse = _get_warehouse(spark, args)
    if args.gold:
        exports.publish_folder(warehouse, args.gold, args.run_no or 1, args.tickers)
    else:
        lake = Lake.under(spark, args.lake)
        healthy = exclude_failed_tickers(
            lake.gold.read(args.tickers), run.read_latest_status(lake)
        )
        warehouse.publish(healthy, args.run_no or max(run.get_last_run_no(lake), 1))


def _releases(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the warehouse's kept releases, the current one last, after restoring one if that is asked."""
    warehouse = _get_warehouse(spark, args)
    if args.restore is not None and args.tickers:
        warehouse.restore_tickers(args.restore, args.tickers)
    elif args.restore is not None:
        warehouse.restore(args.restore)
    for release in warehouse.releases():
        tags = ", ".join(f"{name} {value}" for name, value in release.tags.items())
        print(
            f"release {release.number}: {release.files} files, {release.size} bytes, {tags}"
        )
    if args.changes:
        changed = release_changes(warehouse, *map(warehouse.kept, args.changes))
        changed.orderBy(
            F.desc("removed_rows"), F.desc("largest_revision"), "ticker"
        ).show(args.rows, truncate=False)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the months in which gold doesn't follow from silver, or the warehouse from gold, and mend them if asked."""
    job = reconcile.repair if args.repair else reconcile.audit
    months = job(Lake.under(spark, args.lake), _get_warehouse(spark, args))
    months.orderBy("layer", "ticker", "month_start").show(args.rows, truncate=False)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the tickers out of the warehouse that keep failing or have left the manifest, and that ended long ago."""
    gone = reconcile.unpublish_stale_tickers(
        Lake.under(spark, args.lake), _get_warehouse(spark, args), args.ended_before
    )
    gone.orderBy("last_date", "ticker").show(args.rows, truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a layer's ill-fitting files, and give it the buckets that its size calls for."""
    done = compact(spark, args.layer, args.file_bytes)
    for name, value in {**done.figures(), "left_behind": len(done.left_behind)}.items():
        print(name, value)


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove an archive's uploads that were replaced long ago."""
    report = expire_uploads(spark, args.archive, args.keep_days).report
    report.groupBy("role").sum(
        "kept_uploads", "kept_rows", "removed_uploads", "removed_rows"
    ).show()


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the paths in a layer that no kept version needs. They may be deleted while no job writes to it."""
    for path in Layer.open(spark, args.layer).log.sweep():
        print(path)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show how complete and fresh each ticker is in the warehouse, the worst first."""
    warehouse = Warehouse(spark, args.warehouse, args.table)
    warehouse.register()
    report = availability(warehouse, _load_manifest(spark, args))
    report.orderBy(F.desc_nulls_first("days_behind"), "ticker").show(
        args.rows, truncate=False
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late and corrected prices and readings into silver and gold, and a warehouse if one is given."""
    feeds = [
        with_date_column(read_table(spark, args.data, name))
        for name in ("price_updates", "trend_updates")
    ]
    updates.update_gold(
        Lake.under(spark, args.lake), *feeds, _get_warehouse(spark, args)
    )


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet table of ticker, date, price and update_id to a finished run."""
    updates.correct_prices(
        Lake.under(spark, args.lake),
        spark.read.parquet(args.corrections),
        _get_warehouse(spark, args),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in the feed tables of a data folder."""
    job, feeds = _STREAMS[args.job]
    fixed = []
    if job is layers.SilverPrices:
        fixed.append(checked(read_table(spark, args.data, "ticker_manifest")))
    elif job is monitoring.PriceAlerts:
        fixed.append(read_prices(spark, args.data))
    streams = [read_feed(spark, f"{args.data}/{feed}.parquet", feed) for feed in feeds]
    running = job(spark, args.folder, *fixed)
    running.start(*streams, every=args.every).awaitTermination()
    running.result.read().show(args.rows, truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, audit or model over a data folder."""
    rows = get_reports()[args.name](spark, args.data)
    if args.out:
        rows.write.parquet(args.out)
    else:
        rows.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotelake", description="Currency prices and search interest on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *required: str, **options) -> argparse.ArgumentParser:
        purpose = action.__doc__
        added = commands.add_parser(
            action.__name__.strip("_"), help=purpose, description=purpose, **options
        )
        added.set_defaults(action=action)
        for name in required:
            added.add_argument(f"--{name}", required=True, metavar="FOLDER")
        return added

    def add_manifest(to: argparse.ArgumentParser) -> None:
        choice = to.add_mutually_exclusive_group(required=True)
        choice.add_argument(
            "--manifest", metavar="FILE", help="a CSV or Parquet manifest"
        )
        fields = tuple(name.upper() for name in schemas.MANIFEST.names)
        choice.add_argument(
            "--ticker",
            nargs=4,
            action="append",
            metavar=fields,
            help="one manifest row; repeatable",
        )

    upload = command(_ingest, "landing", "raw")
    upload.add_argument(
        "--identify",
        metavar="FOLDER",
        help="tell each file's kind, and find it in this data folder",
    )
    command(_archive, "data", "archive")

    whole = command(_run, "lake")
    rerun = command(_rerun, "lake")
    silver = command(_silver, "lake")
    for kind in (whole, rerun, silver):
        add_manifest(kind)
        source = kind.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--raw", metavar="FOLDER", help="read the CSV files of this raw layer"
        )
        source.add_argument(
            "--bronze",
            metavar="FOLDER",
            help="read the bronze tables of this data folder",
        )
        source.add_argument(
            "--archive",
            metavar="FOLDER",
            help="read the newest uploads of this archive",
        )
        kind.add_argument(
            "--run-no",
            type=int,
            help="a stopped run's number resumes it; by default a new run starts",
        )
    whole.add_argument(
        "--waves",
        type=int,
        default=1,
        help="build and publish gold in this many resumable parts",
    )
    for guarded in (whole, rerun):
        guarded.add_argument(
            "--max-lost-percent",
            type=float,
            help="fail a ticker that would lose more published days",
        )
    for partial in (rerun, silver):
        partial.set_defaults(waves=1, warehouse=None, max_lost_percent=None)
        partial.add_argument(
            "--failed",
            action="store_true",
            help="only the tickers that failed in the last run",
        )

    build = command(_gold, "lake")
    build.add_argument(
        "--out",
        metavar="FOLDER",
        help="write to this new folder and leave the lake's gold alone",
    )
    build.add_argument(
        "--folder-per-ticker",
        action="store_true",
        help="with --out: give each ticker a subfolder",
    )

    publish = command(_publish, "warehouse")
    origin = publish.add_mutually_exclusive_group(required=True)
    origin.add_argument("--lake", metavar="FOLDER")
    origin.add_argument("--gold", metavar="FOLDER")
    publish.add_argument("--run-no", type=int)

    releases = command(_releases, "warehouse")
    releases.add_argument("--restore", type=int, metavar="RELEASE")
    releases.add_argument(
        "--changes",
        type=int,
        nargs=2,
        metavar=("OLD", "NEW"),
        help="show how two releases differ",
    )

    compare = command(_reconcile, "lake")
    withdraw = command(_withdraw, "lake", "warehouse")
    compare.add_argument(
        "--repair", action="store_true", help="rewrite the months that differ"
    )
    withdraw.add_argument(
        "--ended-before", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )

    check = command(_check, "warehouse")
    add_manifest(check)

    update = command(_update, "lake", "data")
    correct = command(_correct, "lake", "corrections")

    command(_compact, "layer").add_argument(
        "--file-bytes", type=int, help="the size to aim at; by default 256 MB"
    )
    command(_expire, "archive").add_argument("--keep-days", type=float, default=90)
    command(_unused, "layer")

    stream = command(_stream, "data", "folder")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help='keep running, such as "1 minute"; by default catch up and stop'
    )

    listing = "\n".join(
        f"  {name:30}{function.__doc__}" for name, function in get_reports().items()
    )
    report = command(
        _report,
        "data",
        epilog=f"names:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument("name", choices=get_reports(), metavar="NAME")
    report.add_argument(
        "--out",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )

    for chooses in (rerun, silver, build, publish, releases):
        chooses.add_argument("--tickers", nargs="+", help="only these tickers")
    for may_publish in (whole, rerun, update, correct, compare):
        may_publish.add_argument("--warehouse", metavar="FOLDER")
    for uses_table in (
        whole,
        rerun,
        publish,
        releases,
        check,
        update,
        correct,
        compare,
        withdraw,
    ):
        uses_table.add_argument(
            "--table",
            default="series",
            help="the table's name in the schema market_data",
        )
    for shows_rows in (upload, releases, check, stream, report, compare, withdraw):
        shows_rows.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    args.action(build_session(), args)
