"""Publish the series to the Spark catalog for SQL and BI tools.

Each publish creates a numbered release: the files are written, a table is defined over exactly those files, and the
public view is then switched to that table. Readers always see a complete release, even if publishing is interrupted,
and rolling back to an earlier release moves no data.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.runtime import materialize, create_scratch_folder, scratch_scope
from quotelake.sources import filesystem
from quotelake.sources.drift import (
    find_mismatched_months,
    stage_month_overwrite,
    read_months,
)
from quotelake.sources.layers import Layer, to_keys_df
from quotelake.sources.versions import BUCKET, MONTH, Version

# Column mapping as (gold column, published name, published type).
PUBLISHED_COLUMNS = [
    ("ticker", "ticker", "string"),
    ("date", "date", "date"),
    ("price", "price", "float"),
    ("g_trend", "trend", "int"),
    ("pricema", "pricema", "double"),
    ("trendma", "trend_i", "double"),
]
_STORAGE_SCHEMA = schemas.schema(schemas.PUBLISHED, run_no=schemas.INT)
_PARTITIONS_PER_STATEMENT = 1000


def apply_mapping(
    df: DataFrame, mapping: Sequence[tuple[str, str, str]] = PUBLISHED_COLUMNS
) -> DataFrame:
    """Select, rename and cast columns according to a ``(source, target, type)`` mapping."""
    return df.select(
        *[F.col(source).cast(dtype).alias(target) for source, target, dtype in mapping]
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(
            f"{name!r} can't name a schema, table or view: use letters, digits and underscores."
        )
    return name


@dataclass(frozen=True)
class Warehouse:
    """Manages the view ``<schema>.<table>``, with its data files and release log stored in ``<root>/<table>``.

    All tickers share the view, and each row records the run that published it. Tickers are passed to SQL only as
    values, which prevents SQL injection and keeps them case-sensitive. The latest ``kept_releases`` can be restored.
    """

    spark: SparkSession
    root: str
    table: str = "series"
    schema: str = "market_data"
    kept_releases: int = 10

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a temporary warehouse whose files last until the application ends."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            table=f"series_{uuid.uuid4().hex}",
        )

    @property
    def name(self) -> str:
        """The qualified, quoted name of the view over the current release."""
        return self._qualified(self.table)

    @property
    def layer(self) -> Layer:
        """The underlying storage layer. Each release is a version of this layer."""
        return Layer(
            self.spark,
            f"{self.root}/{_validate_identifier(self.table)}",
            _STORAGE_SCHEMA,
            restorable=self.kept_releases,
        )

    def publish(self, gold_df: DataFrame, run_no: int = 1) -> int:
        """Overwrite the published rows of only the tickers in ``gold_df`` and return the release number."""
        return self.release(self.prepare(gold_df, run_no))

    def amend(self, gold_df: DataFrame, run_no: int = 1) -> int:
        """Upsert published rows, rewriting only the affected months, and return the release number."""
        draft = self.layer.draft_upsert(
            apply_mapping(gold_df).withColumn("run_no", F.lit(run_no))
        )
        return self.release(replace(draft, tags={"run_no": run_no}))

    def replace_months(
        self, gold_df: DataFrame, months_df: DataFrame, run_no: int = 1
    ) -> int:
        """Overwrite each ticker and month in ``months_df`` with its ``gold_df`` rows and return the release number."""
        return self._release_months(
            apply_mapping(gold_df).withColumn("run_no", F.lit(run_no)),
            months_df,
            run_no=run_no,
        )

    def withdraw(self, tickers: DataFrame | Sequence[str]) -> int:
        """Delete the published rows of ``tickers``, rewriting only their months, and return the release number."""
        current = self.layer.current()
        empty_df = self.layer.scan([])
        with scratch_scope():
            months_df = materialize(
                find_mismatched_months(empty_df, self._rows_of(tickers, current)),
                "withdrawn",
            )
            return self._release_months(
                empty_df, months_df, withdrawn_from=current.number
            )

    def prepare(self, gold_df: DataFrame, run_no: int = 1) -> Version:
        """Stage what ``publish`` would write without committing it. Audit it with ``layer.scan(draft.parts)``."""
        draft = self.layer.draft_replacement(
            apply_mapping(gold_df).withColumn("run_no", F.lit(run_no))
        )
        return replace(draft, tags={"run_no": run_no})

    def release(self, draft: Version) -> int:
        """Commit a draft as the current release, register it in the catalog, and return its number."""
        self._is_registered()
        release_no = self.layer.commit(draft, **draft.tags).number
        self.register()
        return release_no

    def releases(self) -> list[Version]:
        """Return the restorable releases, current last. Their ``tags`` identify the run or the ``restored`` release."""
        return self.layer.log.kept()

    def kept(self, release_no: int) -> Version:
        """Look up a release by number, raising ValueError if it isn't retained."""
        releases = {release.number: release for release in self.releases()}
        if release_no not in releases:
            raise ValueError(
                f"Release {release_no} of {self.name} isn't kept. These are: {sorted(releases)}."
            )
        return releases[release_no]

    def changes(self, old: Version, new: Version) -> DataFrame:
        """Return ``(ticker, date, before, after)`` for the rows that differ between two releases or drafts.

        ``before`` and ``after`` hold the published values, or null if the row is absent. Rows republished with the same
        values are excluded. Shared folders are skipped, so the cost scales with the data rewritten between the two.
        """
        join_keys = schemas.PUBLISHED.names[:2]

        def scan_unshared(release: Version, other: Version, alias: str) -> DataFrame:
            df = self.layer.scan(sorted(set(release.parts) - set(other.parts)))
            return df.select(
                *join_keys, F.struct(*schemas.PUBLISHED.names[2:]).alias(alias)
            )

        joined_df = scan_unshared(old, new, "before").join(
            scan_unshared(new, old, "after"), join_keys, "full"
        )
        return joined_df.filter(~F.col("before").eqNullSafe(F.col("after")))

    def restore(self, release_no: int) -> None:
        """Roll back to a retained release by committing its files as a new release, unless they are already current."""
        target = self.kept(release_no)
        current = self.layer.current()
        restored = replace(
            current,
            parts=target.parts,
            buckets=target.buckets,
            tags={"restored": release_no},
        )
        self.release(current if current.parts == target.parts else restored)

    def restore_tickers(
        self, release_no: int, tickers: DataFrame | Sequence[str]
    ) -> int:
        """Roll back ``tickers`` to a retained release and return the new release number.

        Any of them absent from that release are deleted; all other tickers are unchanged. Only folders that the two
        releases don't share are compared, and only the months that differ are rewritten.
        """
        target = self.kept(release_no)
        current = self.layer.current()
        shared = set(target.parts) & set(current.parts)
        old_df, current_df = (
            self._rows_of(tickers, release.exchanged(shared, []))
            for release in (target, current)
        )
        with scratch_scope():
            months_df = materialize(
                find_mismatched_months(old_df, current_df), "restored"
            )
            return self._release_months(
                read_months(self.layer, target, months_df),
                months_df,
                partly_restored=release_no,
            )

    def register(self) -> None:
        """Point the catalog at the current release. Idempotent, even in a new session or after an interruption."""
        is_registered = self._is_registered()
        release = self.layer.current()
        sql_args = {"root": filesystem.qualify_path(self.spark, self.root)}
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{_validate_identifier(self.schema)}` LOCATION :root",
            sql_args,
        )
        query = (
            f"SELECT *, {release.buckets} AS buckets FROM {self._define_table(release)}"
        )
        # Replacing a view drops it first, which readers could notice. ALTER VIEW is atomic.
        ddl = (
            f"ALTER VIEW {self.name}"
            if is_registered
            else f"CREATE VIEW {self.name} COMMENT '{self._location}'"
        )
        self.spark.sql(f"{ddl} AS {query}")
        if release.oldest_kept > 1:
            self._forget_tables_before(release.oldest_kept)

    def read(
        self, tickers: Sequence[str] | None = None, with_run_no: bool = False
    ) -> DataFrame:
        """Read the published view, optionally filtered to ``tickers`` and pruned to their buckets."""
        df = self.spark.sql(f"SELECT * FROM {self.name}")
        if tickers is not None:
            hashes = to_keys_df(self.spark, tickers).select(F.hash("ticker")).collect()
            buckets = [
                F.pmod(F.lit(ticker_hash), "buckets") for (ticker_hash,) in hashes
            ]
            df = df.filter(
                F.col(BUCKET).isin(buckets) & F.col("ticker").isin(list(tickers))
            )
        return df.select(*(_STORAGE_SCHEMA if with_run_no else schemas.PUBLISHED).names)

    def published_days(self, tickers_df: DataFrame) -> DataFrame:
        """Return the current release's ``(ticker, date)`` keys for ``tickers_df``. Empty before the first release."""
        df = (
            self.layer.read_matching(tickers_df.select("ticker"))
            if self.releases()
            else self.layer.scan([])
        )
        return df.select("ticker", "date")

    def check_columns(self) -> None:
        """Raise TypeError unless the view's leading columns match the published schema in name, order and type."""
        expected = [(name, dtype) for _, name, dtype in PUBLISHED_COLUMNS]
        actual = self.spark.table(self.name).dtypes[: len(expected)]
        if actual != expected:
            raise TypeError(
                f"{self.name} has the columns {actual}, but should have {expected}."
            )

    def create_ticker_view(self, ticker: str, view: str | None = None) -> None:
        """Create a single-ticker view ``<schema>.<view>`` for dashboards, named after the ticker by default."""
        if (view or ticker).lower() == self.table.lower():
            raise ValueError(
                f"{view or ticker!r} can't name a ticker's view: it names that of all tickers."
            )
        columns = ", ".join(schemas.PUBLISHED.names[1:])
        # Views are stored as SQL text and re-parsed with variable substitution, so pass the ticker as a hex literal.
        ticker_literal = f"CAST(X'{ticker.encode().hex()}' AS STRING)"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(view or ticker)} AS SELECT {columns} "
            f"FROM {self.name} WHERE ticker = {ticker_literal} AND {BUCKET} = pmod(hash({ticker_literal}), buckets)"
        )

    def copy_to_database(
        self, url: str, table: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Truncate and reload an external database table with all published rows over JDBC. The reload isn't atomic."""
        writer = self.read().write.options(
            truncate=True, createTableColumnTypes="ticker VARCHAR(256)"
        )
        qualified_name = ".".join(
            _validate_identifier(name) for name in table.split(".")
        )
        writer.jdbc(url, qualified_name, "overwrite", dict(properties or {}))

    def _rows_of(
        self, tickers: DataFrame | Sequence[str], release: Version
    ) -> DataFrame:
        keys_df = to_keys_df(self.spark, tickers)
        parts = self.layer.parts_for(keys_df, release)
        return (
            self.layer.scan(parts)
            .filter(self.layer.page_filter(keys_df, parts))
            .join(keys_df, "ticker", "left_semi")
        )

    def _release_months(self, df: DataFrame, months_df: DataFrame, **tags: int) -> int:
        """Overwrite the given months in a new release, or keep the current release if there are none."""
        draft = stage_month_overwrite(self.layer, df, months_df)
        return self.release(
            draft if draft == self.layer.current() else replace(draft, tags=tags)
        )

    def _qualified(self, name: str) -> str:
        return f"`{_validate_identifier(self.schema)}`.`{_validate_identifier(name)}`"

    @property
    def _location(self) -> str:
        return quote(filesystem.qualify_path(self.spark, self.layer.path), safe="/:")

    def _is_registered(self) -> bool:
        """Return whether the view exists. Raise if its comment isn't this location, to avoid replacing another view."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        if (
            location := self.spark.catalog.getTable(self.name).description
        ) != self._location:
            raise ValueError(
                f"{self.name} already stands for {location or 'other rows'}, not for {self._location}."
            )
        return True

    def _define_table(self, release: Version) -> str:
        """Create a table with a release's folders as partitions. Its location is empty, so no others are discovered."""
        digest = hashlib.sha256(
            repr((self._location, release.parts)).encode()
        ).hexdigest()[:8]
        table_name = self._qualified(f"{self.table}_release_{release.number}_{digest}")
        table_location = filesystem.qualify_path(
            self.spark, f"{self.root}/{self.table}.releases"
        )
        filesystem.make_folder(self.spark, table_location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({_STORAGE_SCHEMA.toDDL()}, {MONTH} INT, {BUCKET} INT) "
            f"USING parquet PARTITIONED BY ({MONTH}, {BUCKET}) LOCATION :home",
            {"home": table_location},
        )
        for parts in batched(release.parts, _PARTITIONS_PER_STATEMENT):
            partition_specs = [
                f"PARTITION ({MONTH} = {part.month}, {BUCKET} = {part.bucket}) LOCATION '../{self.table}/{part.folder}'"
                for part in parts
            ]
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return table_name

    def _forget_tables_before(self, release_no: int) -> None:
        """Drop the tables of expired releases from the catalog. They are external, so no data files are deleted."""
        for row in self.spark.sql(
            f"SHOW TABLES IN `{self.schema}` LIKE '{self.table}_release_*'"
        ).collect():
            match = re.fullmatch(
                rf"{self.table}_release_(\d+)_[0-9a-f]{{8}}",
                row.tableName,
                re.IGNORECASE,
            )
            if match and int(match[1]) < release_no:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(row.tableName)}")
