"""Dataset and table specifications used to load a provider's release."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from os.path import commonprefix

from pyspark.sql import DataFrame

from locuslake.errors import MissingInputError, SchemaError, UnknownDataset
from locuslake.functions.genomic import KEY_TYPES
from locuslake.sources.formats import TextFormat, resolve_separator

Step = Callable[[DataFrame], DataFrame]


class Layout(Enum):
    """Output file layout of a table."""

    PLAIN = auto()
    SINGLE_FILE = auto()
    BY_CHROMOSOME = auto()


@dataclass(frozen=True)
class Table:
    """Specification of an output table and its source files.

    Attributes:
        name: Table name, used as its subdirectory in the output directory.
        text: Text format of the source files.
        columns: Types of the known source columns, in file order. Supplies the column names for
            headerless formats. With a header, undeclared columns pass through.
        key: Mapping from each shared join key column to its source column.
        parsed_key: Step used instead of ``key`` when the key must be parsed from a field.
        keep_source: Key source columns to also retain under their original names.
        steps: Transformations applied in order after casting and adding the key.
        files: Glob matching the base names of the source files or archive members.
        layout: Output file layout.
    """

    name: str
    text: TextFormat
    columns: Mapping[str, str]
    key: Mapping[str, str] = field(default_factory=dict)
    parsed_key: Step | None = None
    keep_source: Sequence[str] = ()
    steps: Sequence[Step] = ()
    files: str = "*"
    layout: Layout = Layout.PLAIN

    @property
    def field_types(self) -> dict[str, str]:
        """Target type of each known source column. Key types override declared types."""
        return {
            **self.columns,
            **{source: KEY_TYPES[name] for name, source in self.key.items()},
        }

    @property
    def is_located(self) -> bool:
        """Whether the table has ``chromosome`` and ``start`` columns."""
        return bool(self.parsed_key) or {"chromosome", "start"} <= {
            *self.key,
            *self.columns,
        }


@dataclass(frozen=True)
class Dataset:
    """A group of tables loaded together from one delivery.

    Attributes:
        delivery: Name of the release in the input directory.
        tables: Tables to load.
        file_by_file: Whether each file is parsed independently; see ``sources.files.open_files``.
        tolerated: Exception types that are reported per table without stopping the other tables.
            Any other error is raised; for a missing file, this happens before anything is written.
        names_decide: Whether every file must match the glob of exactly one table.
    """

    delivery: str
    tables: Sequence[Table]
    file_by_file: bool = False
    tolerated: tuple[type[Exception], ...] = (MissingInputError,)
    names_decide: bool = False

    @property
    def name(self) -> str:
        """Common prefix of the table names, falling back to the delivery name."""
        return (
            commonprefix([table.name for table in self.tables]).rstrip("_")
            or self.delivery
        )

    @property
    def members(self) -> list[str]:
        """Source file globs for all tables."""
        return [table.files for table in self.tables]

    @property
    def is_all_or_nothing(self) -> bool:
        """Whether the tables must be written together, with no per-table failures tolerated."""
        return not self.tolerated

    @classmethod
    def of(cls, table: Table, file_by_file: bool = False) -> "Dataset":
        """Create a single-table dataset, using the table name as the delivery name."""
        return cls(table.name, [table], file_by_file)

    def delivered_as(
        self,
        separator: str | None = None,
        null_marker: str | None = None,
        only_table: str | None = None,
    ) -> "Dataset":
        """Return a copy with the separator or null marker overridden.

        If ``only_table`` is set, keep only that table and assign all input files to it.
        """
        tables = self.tables
        if only_table:
            tables = [
                replace(table, files="*")
                for table in tables
                if table.name == only_table
            ]
            if not tables:
                raise UnknownDataset(f"{self.delivery} has no table {only_table!r}")
        separator = resolve_separator(separator) if separator else None
        options = {"separator": separator, "null_marker": null_marker}
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        return replace(
            self, tables=[replace(t, text=replace(t.text, **overrides)) for t in tables]
        )

    def by_chromosome(self) -> "Dataset":
        """Return a copy with every table partitioned by chromosome."""
        if not all(table.is_located for table in self.tables):
            raise SchemaError(
                f"not every table of {self.delivery} has a chromosome and a start"
            )
        tables = [replace(table, layout=Layout.BY_CHROMOSOME) for table in self.tables]
        return replace(self, tables=tables)


def typed_columns(type_name: str, *names: str) -> dict[str, str]:
    """Map each column name to ``type_name``, preserving order."""
    return dict.fromkeys(names, type_name)
