"""Shared join key definitions and expressions for chromosomes, alleles and gene names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from locuslake.functions.sqltext import column, literal, quoted
from locuslake.functions.values import cast_value

PRIMARY_CHROMOSOMES = (*(str(number) for number in range(1, 23)), "X", "Y")
HUMAN_TAXON = 9606

KEY_TYPES = {
    "chromosome": "string",
    "start": "bigint",
    "end": "bigint",
    "reference": "string",
    "alternate": "string",
}
VARIANT_KEY = ("chromosome", "start", "reference", "alternate")
SPAN_KEY = tuple(KEY_TYPES)
INTERVAL_KEY = ("chromosome", "start", "end")


def strip_chr(name: str) -> Column:
    """Strip one lower-case ``chr`` prefix, returning null if the result is empty."""
    col_sql = quoted(name)
    return F.expr(
        f"CASE WHEN {col_sql} IN ('', 'chr') THEN NULL"
        f" WHEN startswith({col_sql}, 'chr') THEN substring({col_sql}, 4) ELSE {col_sql} END"
    )


def on_primary_chromosome() -> Column:
    """Check whether ``chromosome`` is 1 to 22, X or Y. Null input returns null."""
    return F.expr(
        f"string(chromosome) IN ({', '.join(map(literal, PRIMARY_CHROMOSOMES))})"
    )


def has_complete_key() -> Column:
    """Check whether all four variant key columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in VARIANT_KEY))


def is_acgt_sequence(allele: Column | str) -> Column:
    """Check whether the allele consists only of upper-case A, C, G and T."""
    return column(allele).rlike(r"^[ACGT]+\z")


def is_anchored_indel() -> Column:
    """Check whether the two alleles are ACGT sequences of different lengths."""
    lengths_differ = F.length("reference") != F.length("alternate")
    return (
        lengths_differ & is_acgt_sequence("reference") & is_acgt_sequence("alternate")
    )


def parse_variant_id(name: str) -> dict[str, Column]:
    """Parse a ``chromosome-start-reference-alternate`` ID into key columns.

    Missing parts are null and extra parts are ignored.
    """
    parts = [f"get(split({quoted(name)}, '-'), {index})" for index in range(4)]
    return {
        "chromosome": F.expr(f"nullif(regexp_replace({parts[0]}, '^chr', ''), '')"),
        "start": F.expr(cast_value(parts[1], "bigint")),
        "reference": F.expr(parts[2]),
        "alternate": F.expr(parts[3]),
    }


def parse_gene_key(value: Column | str) -> dict[str, Column]:
    """Parse ``<id>_<symbol>`` into a gene ID and symbol, ignoring extra parts."""
    parts = F.split(column(value), "_")
    return {"entrez_gene_id": F.get(parts, 0), "symbol": F.get(parts, 1)}


def normalize_gene_name(value: Column | str) -> Column:
    """Trim and upper-case (ASCII only) a gene name for matching. Blank or ``-`` becomes null."""
    normalized = F.translate(
        F.trim(column(value)), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.when(~F.trim(column(value)).isin("", "-"), normalized)
