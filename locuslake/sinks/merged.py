"""A stored table that supports batch upserts and keeps the latest row per key."""

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from locuslake.operators.latest import first_and_latest_per_key, latest_per_key
from locuslake.runtime import filesystem
from locuslake.sinks.ledger import LedgerEntry, Ledger

# Parts up to this size are cheaper to compact with every batch than to keep separate.
SMALL_PART_BYTES = 4 << 20


def _compaction_start_index(part_sizes: Sequence[int]) -> int:
    """Return the index of the oldest part to compact, or the number of parts if none qualifies.

    A part qualifies if it is no larger than all newer parts combined plus ``SMALL_PART_BYTES``.
    """
    for index, size in enumerate(part_sizes):
        if size <= sum(part_sizes[index + 1 :]) + SMALL_PART_BYTES:
            return index
    return len(part_sizes)


class MergedTable:
    """A table of Parquet part folders, with a ledger whose latest entry lists the active parts.

    A merge writes one new part and then commits its entry, so an interruption leaves the previous
    snapshot readable. Each batch is compacted with the newest parts only, skipping older parts that
    are larger than all newer ones combined: a small batch doesn't rewrite a large table, and the
    number of parts stays logarithmic. Folders from earlier runs are never deleted here; those not
    referenced by the latest entry can be deleted between runs.

    Args:
        spark: The Spark session.
        path: The table's root folder.
        schema: The schema of both the batches and the table.
        keys: The merge key columns, which identify versions of the same record.
        order: The columns that order a key's versions. Arrival order is ignored, so replaying a
            batch is idempotent.
        keep_first: Whether to also keep the first row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        keep_first: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._rule = {
            "keys": list(keys),
            "order": list(order),
            "keep_first": keep_first,
        }
        self._ledger = Ledger(spark, path)
        self._own_folders: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "MergedTable | None":
        """Open the merged table at ``path`` from its ledger; return ``None`` if there isn't one."""
        snapshot = Ledger(spark, path).last()
        if not snapshot or "rule" not in snapshot:
            return None
        return cls(
            spark, path, StructType.fromJson(snapshot["schema"]), **snapshot["rule"]
        )

    def merged_batches(self) -> set[str]:
        """Return the names of all committed batches."""
        return {entry["batch"] for entry in self._ledger.entries()}

    def merge(self, batch: str, rows: DataFrame) -> None:
        """Upsert ``rows`` and commit them under the name ``batch``."""
        snapshot = self._ledger.last() or {"parts": [], "replaced": []}
        parts = snapshot["parts"]
        start_index = _compaction_start_index([part["bytes"] for part in parts])
        retained_parts = parts[:start_index]
        replaced_parts = parts[start_index:]

        folder = self._free_folder(in_use=parts + snapshot["replaced"])
        part_path = posixpath.join(self._path, folder)
        rows = rows.unionByName(self._read(replaced_parts)) if replaced_parts else rows
        self._combine(rows).write.parquet(part_path, mode="overwrite")

        new_part = {
            "folder": folder,
            "bytes": filesystem.size_in_bytes(self._spark, part_path),
        }
        metadata = {"schema": self._schema.jsonValue(), "rule": self._rule}
        self._ledger.append(
            batch=batch,
            parts=[*retained_parts, new_part],
            replaced=replaced_parts,
            **metadata,
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        snapshot = self._ledger.last()
        if snapshot is None:
            return self._spark.createDataFrame([], self._schema)
        df = self._read(snapshot["parts"])
        return df if len(snapshot["parts"]) == 1 else self._combine(df)

    def _combine(self, rows: DataFrame) -> DataFrame:
        deduplicate = (
            first_and_latest_per_key if self._rule["keep_first"] else latest_per_key
        )
        return deduplicate(rows, self._rule["keys"], self._rule["order"])

    def _free_folder(self, in_use: Sequence[LedgerEntry]) -> str:
        """Allocate a part folder, reusing one from this run if no reader can still need it."""
        reusable_folders = self._own_folders - {part["folder"] for part in in_use}
        folder = min(reusable_folders, default=f"part-{uuid.uuid4().hex}")
        self._own_folders.add(folder)
        return folder

    def _read(self, parts: Sequence[LedgerEntry]) -> DataFrame:
        part_paths = (posixpath.join(self._path, part["folder"]) for part in parts)
        return self._spark.read.schema(self._schema).parquet(*part_paths)
