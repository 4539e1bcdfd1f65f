"""Exceptions that callers can handle."""


class LocusLakeError(Exception):
    """Base class of the errors raised by this package."""


class MissingInputError(LocusLakeError):
    """A required input file is missing."""


class SchemaError(LocusLakeError):
    """Columns are missing, conflicting, or incompatible with the stored table's schema."""


class UnknownDataset(LocusLakeError):
    """The requested dataset is not in the catalogue."""


class TableExistsError(LocusLakeError):
    """A write would overwrite an existing table that must be preserved."""


class LoadFailed(LocusLakeError):
    """One or more of a dataset's tables failed to load."""


class NotATableError(LocusLakeError):
    """A write would overwrite a path that is not a Parquet table."""
