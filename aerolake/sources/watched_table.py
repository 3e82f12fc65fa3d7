"""A table that also supports file streams and SQL views, which read files directly and ignore commit markers."""

from __future__ import annotations

from collections.abc import Iterator

from aerolake.sources.batch_table import Batch, BatchTable

PENDING_DIR = "_pending"


class StreamableTable(BatchTable):
    """Writes each batch to a hidden directory and moves it to its final location only after it is published.

    If the writer fails in between, the next job that accesses the table completes the move.
    """

    def newest_first(self) -> Iterator[Batch]:
        """Yield the published batches, newest first, completing any pending move before yielding a batch."""
        pending_paths = None
        for batch in super().newest_first():
            pending_paths = (
                self.folder.glob(f"{PENDING_DIR}/batch=*")
                if pending_paths is None
                else pending_paths
            )
            yield (
                self._moved_into_place(batch)
                if self._write_folder(batch) in pending_paths
                else batch
            )

    def labelled(self, label: str) -> Batch | None:
        """Return the batch with this label, if any, after completing any pending move."""
        batch = super().labelled(label)
        return batch and self._moved_into_place(batch)

    def _write_folder(self, batch: Batch) -> str:
        return f"{PENDING_DIR}/batch={batch.id}"

    def _publish(self, batch: Batch) -> Batch:
        return self._moved_into_place(super()._publish(batch))

    def _moved_into_place(self, batch: Batch) -> Batch:
        """Move a batch to its final location. Object store renames are not atomic, so a partial move resumes file by file."""
        pending_path = self._write_folder(batch)
        if self.folder.exists(pending_path) and not self.folder.exists(batch.folder):
            self.folder.rename(pending_path, batch.folder)
        for file_path in self.folder.glob(
            pending_path + "/*" * len(self.partitioning.schema) + "/part-*"
        ):
            self.folder.rename(
                file_path, batch.folder + file_path.removeprefix(pending_path)
            )
        return batch
