"""A durable commit log of a job's completed steps, stored alongside its output."""

import json
import posixpath
from typing import Any

from pyspark.sql import SparkSession

from locuslake.runtime import filesystem

LedgerEntry = dict[str, Any]


class Ledger:
    """A single-writer commit log of numbered JSON entries in ``<folder>/_ledger``.

    Entries are immutable and written atomically. A job writes its data before appending the entry,
    so after an interruption any data without an entry is known to be uncommitted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = posixpath.join(folder, "_ledger")

    def entries(self) -> list[LedgerEntry]:
        """Return all entries, oldest first."""
        return [self._read(name) for name in self._names()]

    def last(self) -> LedgerEntry | None:
        """Return the latest entry, or ``None`` if the ledger is empty."""
        names = self._names()
        return self._read(names[-1]) if names else None

    def append(self, **entry: Any) -> None:
        """Append an entry for a completed step."""
        path = posixpath.join(self._folder, f"{len(self._names()):010d}.json")
        filesystem.write_text_atomic(
            self._spark, path, json.dumps(entry, sort_keys=True)
        )

    def _names(self) -> list[str]:
        names = filesystem.list_names(self._spark, self._folder)
        return [name for name in names if name.endswith(".json")]

    def _read(self, name: str) -> LedgerEntry:
        return json.loads(
            filesystem.read_text(self._spark, posixpath.join(self._folder, name))
        )
