"""Row filters shared by loaders and analyses."""

from pyspark.sql import DataFrame

from locuslake.functions.genomic import has_complete_key, on_primary_chromosome
from locuslake.functions.sqltext import column
from locuslake.functions.votes import CANONICAL_FLAG


def filter_primary_chromosomes(df: DataFrame) -> DataFrame:
    """Keep rows on chromosomes 1 to 22, X and Y."""
    return df.filter(on_primary_chromosome())


def filter_complete_keys(df: DataFrame) -> DataFrame:
    """Keep rows that have a chromosome, a start position and both alleles."""
    return df.filter(has_complete_key())


def filter_equals(df: DataFrame, name: str, value: object) -> DataFrame:
    """Keep rows where column ``name`` equals ``value``."""
    return df.filter(column(name) == value)


def filter_not_null(df: DataFrame, name: str) -> DataFrame:
    """Keep rows where column ``name`` is not null."""
    return df.filter(column(name).isNotNull())


def filter_canonical(df: DataFrame, flags: str = "VEP_canonical") -> DataFrame:
    """Keep variants with at least one transcript flagged as canonical."""
    return df.filter(column(flags).contains(CANONICAL_FLAG))
