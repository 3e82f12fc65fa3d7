"""Incremental export of marts to an external analytical database, over JDBC or as Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_trunc, lit

from aerolake.plans.marts.store import MARTS, MartStore
from aerolake.session import cached
from aerolake.sources.files import Folder
from aerolake.sources.keyed_table import TableLayout


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC export target. ``options`` are Spark's JDBC options, such as ``user`` or ``createTableOptions``.

    At most ``connections`` tasks write concurrently. ``text_type`` overrides the dialect's type for string columns.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str | None = None

    def append(self, mart: TableLayout, df: DataFrame) -> None:
        """Append rows to the mart's table, creating it if necessary."""
        options = {
            "numPartitions": self.connections,
            "batchsize": 10_000,
            **self.options,
        }
        if self.text_type:
            text_columns = (
                name for name, dtype in mart.columns.items() if dtype == "string"
            )
            options["createTableColumnTypes"] = ", ".join(
                f"{name} {self.text_type}" for name in text_columns
            )
        df.write.options(**options).jdbc(self.url, mart.name, mode="append")

    def read(self, spark: SparkSession, mart: TableLayout) -> DataFrame:
        """Read the mart's table over JDBC."""
        return spark.read.options(preferTimestampNTZ=True, **self.options).jdbc(
            self.url, mart.name
        )


@dataclass(frozen=True)
class ParquetTarget:
    """A Parquet target with one directory per mart, for databases that load from storage. Tasks write in parallel."""

    location: str

    def append(self, mart: TableLayout, df: DataFrame) -> None:
        """Append Parquet files to the mart's directory."""
        df.write.mode("append").parquet(f"{self.location}/{mart.name}")

    def read(self, spark: SparkSession, mart: TableLayout) -> DataFrame:
        """Read the Parquet files in the mart's directory."""
        return spark.read.parquet(f"{self.location}/{mart.name}")


ExportTarget = JdbcTarget | ParquetTarget


def open_target(
    uri: str, options: Mapping[str, str] | None = None, text_type: str | None = None
) -> ExportTarget:
    """Return a JDBC target for a ``jdbc:...`` URI and a Parquet target otherwise."""
    return (
        JdbcTarget(uri, options or {}, text_type=text_type)
        if uri.startswith("jdbc:")
        else ParquetTarget(uri)
    )


def format_for_export(df: DataFrame, mart: TableLayout) -> DataFrame:
    """Select the mart's columns, with timestamps as whole-second UTC ``timestamp_ntz`` and null strings as empty."""

    def convert_column(name: str, dtype: str) -> Column:
        if dtype == "timestamp":
            return date_trunc("second", name).cast("timestamp_ntz")
        return coalesce(name, lit("")) if dtype == "string" else col(name)

    return df.select(
        *(
            convert_column(name, dtype).alias(name)
            for name, dtype in mart.columns.items()
        )
    )


def export_marts(
    store: MartStore, target: ExportTarget, checkpoint_location: str
) -> dict[str, int]:
    """Export the latest version of every key written since the last export and return the row count per mart.

    Marts with no new batches are skipped. Each mart is checkpointed after its write, so a failed export is resent in
    full (at-least-once delivery). Like the marts, the target should deduplicate by key on the latest ``updated_at``.
    """
    checkpoints = Folder(store.spark, checkpoint_location)

    def export_mart(mart: TableLayout) -> int:
        last_exported = max(
            (
                int(path.split("/")[1])
                for path in checkpoints.glob(f"{mart.name}/[0-9]*")
            ),
            default=0,
        )
        pending_batches = store[mart].added_since(last_exported)
        if not pending_batches:
            return 0
        with cached(
            format_for_export(mart.newest(store[mart].read(pending_batches)), mart)
        ) as export_df:
            if row_count := export_df.count():
                target.append(mart, export_df)
        checkpoints.create(f"{mart.name}/{pending_batches[-1].number}")
        return row_count

    return {mart.name: export_mart(mart) for mart in MARTS}
