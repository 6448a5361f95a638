"""Versioned outputs that are committed atomically and never overwritten.

An output directory contains numbered snapshots (`v000001`, `v000002`, ...). A snapshot is complete
once its `_COMPLETE` marker exists, and the latest complete snapshot is the current output. A failed
job therefore leaves the previous output readable, and a rerun deletes nothing. Concurrent writers
to the same directory are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from rostrum.sources import filesystem


@dataclass(frozen=True)
class Snapshot:
    """One version of the output in `folder`. `notes` holds the metadata saved on commit."""

    folder: str
    number: int
    notes: dict[str, Any]

    @property
    def path(self) -> str:
        return f"{self.folder}/v{self.number:06d}"

    @property
    def completion_file(self) -> str:
        return f"{self.path}/_COMPLETE"


def _list_snapshot_numbers(spark: SparkSession, folder: str) -> list[int]:
    names = filesystem.list_names(spark, folder, "v[0-9]*")
    return sorted(int(name[1:]) for name in names if name[1:].isdigit())


@contextmanager
def new_snapshot(spark: SparkSession, folder: str, **notes: Any) -> Iterator[Snapshot]:
    """Yield the next snapshot for writing, and commit it if the context exits without error."""
    snapshot = Snapshot(
        folder, max(_list_snapshot_numbers(spark, folder), default=0) + 1, notes
    )
    yield snapshot
    filesystem.write_text(spark, snapshot.completion_file, json.dumps(snapshot.notes))


def write_metadata_snapshot(
    spark: SparkSession, folder: str, notes: Mapping[str, Any]
) -> None:
    """Commit a snapshot that contains only metadata."""
    with new_snapshot(spark, folder) as snapshot:
        snapshot.notes.update(notes)


def iter_complete_snapshots(spark: SparkSession, folder: str) -> Iterator[Snapshot]:
    """Yield the complete snapshots in `folder`, newest first."""
    for number in reversed(_list_snapshot_numbers(spark, folder)):
        snapshot = Snapshot(folder, number, {})
        if filesystem.exists(spark, snapshot.completion_file):
            snapshot.notes.update(
                json.loads(filesystem.read_text(spark, snapshot.completion_file))
            )
            yield snapshot


def get_current_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    return next(iter_complete_snapshots(spark, folder), None)


def hide_superseded_snapshots(spark: SparkSession, folder: str) -> None:
    """Prefix every complete snapshot directory except the current one with an underscore.

    Spark, Hadoop and Arrow ignore such paths, so reading `folder` directly returns a single version
    of the table. The files remain until their owner expires them.
    """
    for snapshot in list(iter_complete_snapshots(spark, folder))[1:]:
        filesystem.rename(
            spark, snapshot.path, f"{folder}/_{snapshot.path.rpartition('/')[2]}"
        )
