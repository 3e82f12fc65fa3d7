"""A Parquet table written in atomic, immutable batches.

Plain Parquet has no transactions, so each write goes to a new directory and is committed by creating a marker file::

    table/kind=append/batch=<id>/<partition directories>/part-*.parquet
    table/_published/<number // 1000>/<number>.<kind>.<id>.<label>.<rows>

Two kinds of metadata file keep read and write costs from growing with the table's history. ``_labels/<label>/`` points
to a label's commit marker, and ``_live/<id>`` stores the table's manifest from just before a superseding batch.

A failed write leaves an uncommitted directory that readers ignore, and a write whose label is already committed is
skipped. This makes retries and replayed micro-batches idempotent, including on object stores. Nothing is ever deleted:
a batch only records the directories it supersedes, which :meth:`BatchTable.superseded_folders` lists for the store's
retention policy.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from aerolake.schemas import Schema, conform_to_schema, to_ddl, create_empty_df
from aerolake.session import configure, map_concurrently
from aerolake.sources.files import Folder

MARKERS_DIR = "_published"
SUPERSEDES_DIR = "_supersedes"
LABELS_DIR = "_labels"
SUMMARIES_DIR = "_live"
APPEND, REPLACE = "append", "replace"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writers and incremental readers list only the newest marker directories, regardless of the table's age.
MARKERS_PER_FOLDER = 1000


class Batch(NamedTuple):
    """A committed write. ``number`` is its commit sequence number; ``id`` is the value of its ``batch`` column."""

    number: int
    kind: str
    id: int
    label: str
    rows: int

    @property
    def folder(self) -> str:
        """The batch's data directory, relative to the table root."""
        return f"kind={self.kind}/batch={self.id}"

    @property
    def marker(self) -> str:
        """The path of the batch's commit marker, relative to the table root."""
        return f"{MARKERS_DIR}/{self.number // MARKERS_PER_FOLDER:07d}/{'.'.join(map(str, self))}"

    @property
    def is_compaction(self) -> bool:
        """Whether the batch only rewrote existing rows. Replacements that change the data carry a label."""
        return self.kind == REPLACE and not self.label


class TableManifest(NamedTuple):
    """The live ``batches`` as of commit number ``through``, and their superseded (``hidden``) directories."""

    through: int
    batches: list[Batch]
    hidden: list[str]


class Partitioning(NamedTuple):
    """A table's partition columns, the expressions that derive them, and the clustering key within a partition."""

    schema: Schema
    derive: Callable[[], Mapping[str, Column]] = dict
    cluster: Callable[[], Column] | None = None


UNPARTITIONED = Partitioning({})


class BatchTable:
    """A table of committed batches. Reads include the partition columns and ``batch``, which increases per write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        partitioning: Partitioning = UNPARTITIONED,
        sort_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, location)
        self.schema = schema
        self.partitioning = partitioning
        self._sort_by = sort_by
        self._stored_schema = schema | partitioning.schema | {"batch": "bigint"}
        self._listed: dict[str, list[str]] = {}

    def newest_first(self) -> Iterator[Batch]:
        """Yield committed batches, newest first, listing marker directories lazily. A new table yields nothing."""
        seen_ids = set()
        for folder in reversed(self.folder.glob(f"{MARKERS_DIR}/[0-9]*")):
            for batch in sorted(
                map(_parse_marker, self.folder.glob(f"{folder}/[0-9]*")), reverse=True
            ):
                if batch.id not in seen_ids:
                    seen_ids.add(batch.id)
                    yield batch

    def last(self) -> Batch | None:
        """Return the latest committed batch, or None if there is none."""
        return next(self.newest_first(), None)

    def batches(self, after: int = 0) -> list[Batch]:
        """Return the batches with a commit number greater than ``after``, oldest first."""
        return sorted(
            takewhile(lambda batch: batch.number > after, self.newest_first())
        )

    def added_since(self, number: int) -> list[Batch]:
        """Return the batches committed after ``number``. Compactions are included only for an initial load from 0."""
        return [
            batch
            for batch in self.batches(after=number)
            if not (number and batch.is_compaction)
        ]

    def labelled(self, label: str) -> Batch | None:
        """Return the committed batch with this label, regardless of its age, or None if there is none."""
        attempts = (
            sorted(map(_parse_marker, self.folder.glob(f"{LABELS_DIR}/{label}/[0-9]*")))
            if label
            else []
        )
        return next(
            (batch for batch in reversed(attempts) if self.folder.exists(batch.marker)),
            None,
        )

    def last_label(self, source: str) -> list[str]:
        """Return the tokens after the prefix of the latest ``<source>-...`` label, where a job records its progress."""
        labels = (batch.label.split("-") for batch in self.newest_first())
        return next((tokens[1:] for tokens in labels if tokens[0] == source), [])

    def progress(self, source: str) -> int:
        """Return a job's offset in its upstream table: ``n`` from the latest ``<source>-...-<n>`` label, or 0."""
        return int((self.last_label(source) or [0])[-1])

    def contents(self, batches: Sequence[Batch] | None = None) -> TableManifest:
        """Build a manifest from the given batches, or by default from the latest stored manifest and later batches."""
        manifest = None
        if batches is None:
            batches = []
            for batch in self.newest_first():
                if manifest and batch.number <= manifest.through:
                    break
                batches.append(batch)
                if not manifest and batch.kind == REPLACE:
                    manifest = TableManifest(
                        *json.loads(self.folder.read(f"{SUMMARIES_DIR}/{batch.id}"))
                    )
        manifest = manifest or TableManifest(0, [], [])
        superseded = self._superseded_by(batches).union(manifest.hidden)
        all_batches = [*(Batch(*fields) for fields in manifest.batches), *batches]
        live = {
            batch.folder: batch
            for batch in all_batches
            if batch.folder not in superseded
        }
        last_number = max((batch.number for batch in batches), default=0)
        return TableManifest(
            last_number,
            sorted(live.values()),
            sorted(leaf for leaf in superseded if _batch_folder(leaf) in live),
        )

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read all batches or the given ones, excluding the data they supersede. A corrupt file raises an error."""
        _, live, superseded = self.contents(batches)
        affected = set(map(_batch_folder, superseded))
        unaffected = [batch.folder for batch in live if batch.folder not in affected]
        return self.read_folders(
            unaffected
            + self._leaves(
                [batch for batch in live if batch.folder in affected], superseded
            )
        )

    def read_partitions(
        self, column: str, predicate: Callable[[str | None], bool]
    ) -> DataFrame:
        """Read partitions whose ``column``, as a string, matches ``predicate``. Pruned files are never listed."""
        partitions = self.partition_folders().items()
        return self.read_folders(
            [
                folder
                for name, folders in partitions
                if predicate(get_partition_value(name, column))
                for folder in folders
            ]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given batch or partition directories."""
        if not folders:
            return create_empty_df(self.spark, self._stored_schema)
        reader = self.spark.read.schema(to_ddl(self._stored_schema)).option(
            "basePath", self.folder.location
        )
        return reader.parquet(*(self.folder / folder for folder in folders)).selectExpr(
            *self._stored_schema
        )

    def append(
        self, rows: DataFrame, label: str = "", supersedes: Sequence[str] = ()
    ) -> Batch | None:
        """Append ``rows`` as one batch, hiding the ``supersedes`` directories from readers in the same commit.

        Returns the batch, or None if there was nothing to commit. Rebalancing writes a small partition as one file and
        splits a large one across many tasks.
        """
        partition_schema, derive, cluster = self.partitioning
        cluster_columns = {"_cluster": cluster()} if cluster else {}
        rows = conform_to_schema(rows, self.schema).withColumns(
            {**derive(), **cluster_columns}
        )
        return self.write_arranged(
            rows.hint("rebalance", *partition_schema, *cluster_columns).drop(
                *cluster_columns
            ),
            label,
            supersedes,
        )

    def write_arranged(
        self, rows: DataFrame, label: str = "", supersedes: Sequence[str] = ()
    ) -> Batch | None:
        """Like :meth:`append`, but for rows that already have their partition columns and are already repartitioned."""
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A batch label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if existing_batch := self.labelled(label):
            return existing_batch
        last = self.last()
        batch = Batch(
            0,
            REPLACE if supersedes else APPEND,
            max(time.time_ns(), last.id + 1 if last else 0),
            label,
            0,
        )
        partition_columns = list(self.partitioning.schema)
        if sort_columns := [*partition_columns, *self._sort_by]:
            rows = rows.sortWithinPartitions(*sort_columns)
        output_folder = self._write_folder(batch)
        rows.write.partitionBy(*partition_columns).parquet(self.folder / output_folder)

        # Counting reads only the Parquet footers, and verifies that every file is readable before the commit.
        batch = batch._replace(rows=self.read_folders([output_folder]).count())
        if supersedes:
            self.folder.create(f"{SUPERSEDES_DIR}/{batch.id}", "\n".join(supersedes))
            self.folder.create(
                f"{SUMMARIES_DIR}/{batch.id}", json.dumps(self.contents())
            )
        return self._publish(batch) if batch.rows or supersedes else None

    def compact(self) -> Batch | None:
        """Compact each partition that spans several batches into fewer files. Readers see the same rows."""
        fragmented_folders = self.folders_to_rewrite(
            lambda name, folders: len(folders) > 1
        )
        compacted_df = (
            self.read_folders(fragmented_folders)
            .drop("batch")
            .hint("rebalance", *self.partitioning.schema)
        )
        return (
            self.write_arranged(compacted_df, supersedes=fragmented_folders)
            if fragmented_folders
            else None
        )

    def partition_folders(
        self, batches: Sequence[Batch] | None = None
    ) -> dict[str, list[str]]:
        """The live folders of each partition, such as ``month=202402``, in all batches or the given ones."""
        _, live, superseded = self.contents(batches)
        folders_by_partition: dict[str, list[str]] = {}
        for folder in self._leaves(live, superseded):
            folders_by_partition.setdefault(
                folder.removeprefix(_batch_folder(folder)).lstrip("/"), []
            ).append(folder)
        return folders_by_partition

    def folders_to_rewrite(
        self, predicate: Callable[[str, list[str]], bool]
    ) -> list[str]:
        """Return the directories of the partitions that match ``predicate``.

        If all of a batch's live partitions match, its root is returned instead, so later listings can skip the batch.
        """
        selected, retained = [], []
        for name, folders in self.partition_folders().items():
            (selected if predicate(name, folders) else retained).extend(folders)
        retained_roots = set(map(_batch_folder, retained))
        return sorted(
            {
                (
                    folder
                    if _batch_folder(folder) in retained_roots
                    else _batch_folder(folder)
                )
                for folder in selected
            }
        )

    def superseded_folders(self) -> list[str]:
        """Return the superseded directories. They can be deleted once every downstream job has read past them."""
        return sorted(self._superseded_by(self.batches()))

    def _write_folder(self, batch: Batch) -> str:
        return batch.folder

    def _publish(self, batch: Batch) -> Batch:
        """Commit the batch, retrying until it has the highest commit number.

        With concurrent writers, a batch could otherwise keep a number that an incremental reader has just passed.
        """
        while True:
            max_other_number = next(
                (other.number for other in self.newest_first() if other.id != batch.id),
                0,
            )
            if batch.number > max_other_number:
                return batch
            batch = batch._replace(number=max_other_number + 1)
            if batch.label:
                self.folder.create(
                    f"{LABELS_DIR}/{batch.label}/{batch.marker.rpartition('/')[2]}"
                )
            self.folder.create(batch.marker)

    def _superseded_by(self, batches: Sequence[Batch]) -> set[str]:
        file_contents = (
            self.folder.read(f"{SUPERSEDES_DIR}/{batch.id}")
            for batch in batches
            if batch.kind == REPLACE
        )
        return {folder for text in file_contents for folder in text.split("\n")}

    def _leaves(self, batches: Sequence[Batch], superseded: Sequence[str]) -> list[str]:
        """List the batches' live partition directories. Batches are immutable, so their listings are cached."""
        live, superseded = [batch.folder for batch in batches], set(superseded)
        uncached = [folder for folder in live if folder not in self._listed]
        partition_glob = "".join(f"/{name}=*" for name in self.partitioning.schema)
        self._listed.update(
            zip(
                uncached,
                map_concurrently(
                    self.spark,
                    lambda path: self.folder.glob(path + partition_glob),
                    uncached,
                ),
            )
        )
        return [
            leaf
            for folder in live
            for leaf in self._listed[folder]
            if leaf not in superseded
        ]


def get_partition_value(partition: str, column: str) -> str | None:
    """The text of one column in a partition's name, such as ``202402`` in ``month=202402``."""
    value = dict(part.split("=") for part in partition.split("/"))[column]
    return None if value == NULL_PARTITION else value


def _parse_marker(path: str) -> Batch:
    number, kind, batch_id, label, row_count = path.rpartition("/")[2].split(".")
    return Batch(int(number), kind, int(batch_id), label, int(row_count))


def _batch_folder(folder: str) -> str:
    return "/".join(folder.split("/")[:2])
