"""Dataset definitions for HGMD, a versioned mutation catalog delivered as a three-file archive.

Each factory takes ``version``, the tag used in file names and headers, and ``ending``, the file
name suffix.
"""

from functools import partial

from pyspark.sql import DataFrame

from locuslake.datasets.spec import Dataset, Step, Table, typed_columns
from locuslake.datasets.variants import ANNOVAR_KEY, DOT_NULL_FORMAT
from locuslake.functions.genomic import INTERVAL_KEY, parse_gene_key
from locuslake.functions.lists import parse_class_lists, split_list
from locuslake.operators.names import drop_columns, rename_versioned

DELIVERY = "hgmd"
VERSIONS = ("HGMD2023Q3", "HGMD2024Q1")
CURRENT_VERSION = VERSIONS[-1]

GENE_FIELD = "#EntrezGeneID_GeneSymbol"
GENE_KEY = dict(zip(INTERVAL_KEY, ("Chr", "Start", "End")))
GENE_COLUMNS = typed_columns("string", GENE_FIELD, *GENE_KEY.values(), "Phenotypes")

# Columns specific to the variant file; each is prefixed with the version in the file header.
VARIANT_COLUMNS = {
    **typed_columns("string", "ID", "CLASS", "GENE", "PHEN"),
    "RANKSCORE": "float",
    **typed_columns("bigint", "END", "SVLEN"),
}


def _split_gene_field(df: DataFrame) -> DataFrame:
    return drop_columns(df.withColumns(parse_gene_key(GENE_FIELD)), [GENE_FIELD])


def _parse_variant_classes(df: DataFrame) -> DataFrame:
    return df.withColumn("variant_class", split_list("Phenotypes", ",")).drop(
        "Phenotypes"
    )


def _parse_phenotypes_by_class(df: DataFrame) -> DataFrame:
    return df.withColumns(parse_class_lists("Phenotypes")).drop("Phenotypes")


def _build_gene_dataset(name: str, ending: str, parse_phenotypes: Step) -> Dataset:
    steps = [_split_gene_field, parse_phenotypes]
    table = Table(
        name, DOT_NULL_FORMAT, GENE_COLUMNS, GENE_KEY, steps=steps, files=name + ending
    )
    return Dataset(DELIVERY, [table], file_by_file=True)


def hgmd_gene_lite(version: str = CURRENT_VERSION, ending: str = ".txt") -> Dataset:
    """HGMD genes, each with an array of mutation classes."""
    return _build_gene_dataset(
        f"hg38_{version}_gene_lite", ending, _parse_variant_classes
    )


def hgmd_gene_sorted(version: str = CURRENT_VERSION, ending: str = ".txt") -> Dataset:
    """HGMD genes, each with one phenotype array per mutation class."""
    return _build_gene_dataset(
        f"hg38_{version}_gene_sorted", ending, _parse_phenotypes_by_class
    )


def hgmd_variant(version: str = CURRENT_VERSION, ending: str = ".txt") -> Dataset:
    """HGMD mutations, with version-independent column names."""
    name = f"hg38_{version}_variant"
    columns = {
        **typed_columns("string", *ANNOVAR_KEY.values()),
        **{f"{version}_{header}": dtype for header, dtype in VARIANT_COLUMNS.items()},
    }
    steps = [partial(rename_versioned, version=version)]
    table = Table(
        name, DOT_NULL_FORMAT, columns, ANNOVAR_KEY, steps=steps, files=name + ending
    )
    return Dataset(DELIVERY, [table], file_by_file=True)


def hgmd_release(version: str = CURRENT_VERSION, ending: str = ".txt") -> Dataset:
    """All three tables of one HGMD version; nothing is written if any table is missing."""
    factories = (hgmd_gene_lite, hgmd_gene_sorted, hgmd_variant)
    tables = [factory(version, ending).tables[0] for factory in factories]
    return Dataset(DELIVERY, tables, file_by_file=True, tolerated=())
