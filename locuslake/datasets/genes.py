"""Dataset definitions for releases with one record per gene or transcript."""

from functools import partial

from pyspark.sql import DataFrame

from locuslake.datasets.spec import Dataset, Layout, Table, typed_columns
from locuslake.functions.genomic import HUMAN_TAXON
from locuslake.functions.lists import split_list
from locuslake.operators.filters import filter_equals
from locuslake.operators.keys import to_one_based
from locuslake.operators.names import (
    drop_columns,
    sanitize_brackets,
    sanitize_collapse,
    sanitize_dots,
    sanitize_each,
)
from locuslake.operators.values import flatten_newlines, fill_nulls_by_key
from locuslake.sources.formats import TextFormat, resolve_separator

# Entrez ids for the three genes whose id is missing from the Cancer Gene Census.
CENSUS_MISSING_IDS = {"HMGN2P46": 283651, "MALAT1": 378938, "MDS2": 259283}


def dbnsfp_gene() -> Dataset:
    """dbNSFP's gene table."""
    table = Table(
        "dbnsfp_gene",
        TextFormat(null_marker="."),
        {
            **typed_columns("string", "Gene_name", "chr", "Gene_old_names"),
            "P(HI)": "double",
            **typed_columns("string", "Function description", "Expression (tissue) "),
        },
        key={"chromosome": "chr"},
        steps=[sanitize_brackets],
        layout=Layout.SINGLE_FILE,
    )
    return Dataset.of(table)


def _fill_census_ids(df: DataFrame) -> DataFrame:
    return fill_nulls_by_key(df, "Gene Symbol", "Entrez GeneId", CENSUS_MISSING_IDS)


def cosmic_gene_census(separator: str = "comma") -> Dataset:
    """COSMIC's Cancer Gene Census, with three missing gene ids filled from a lookup."""
    table = Table(
        "cosmic_gene_census",
        TextFormat(resolve_separator(separator)),
        {
            **typed_columns("string", "Gene Symbol", "Name"),
            "Entrez GeneId": "bigint",
            "Tier": "int",
            **typed_columns("string", "Tumour Types (Somatic)", "Role in Cancer"),
        },
        steps=[_fill_census_ids, sanitize_collapse],
        layout=Layout.SINGLE_FILE,
    )
    return Dataset.of(table)


def _parse_aliases(df: DataFrame) -> DataFrame:
    return df.withColumn("alias", split_list("Synonyms", "|")).drop("Synonyms")


def gene_info(taxon: int = HUMAN_TAXON) -> Dataset:
    """NCBI's gene catalog filtered to one taxon, with aliases parsed into an array."""
    columns = {
        **typed_columns("bigint", "GeneID", "#tax_id"),
        **typed_columns("string", "Symbol", "Synonyms", "chromosome"),
        **typed_columns("string", "map_location", "description", "type_of_gene"),
    }
    table = Table(
        "gene_info",
        TextFormat(null_marker="-"),
        columns,
        key={"chromosome": "chromosome"},
        steps=[partial(filter_equals, name="#tax_id", value=taxon), _parse_aliases],
    )
    return Dataset.of(table)


def gene2refseq(zero_based: bool = False) -> Dataset:
    """NCBI's transcript mappings. Start positions are unchanged unless ``zero_based`` is set.

    ``-`` is read as null except in ``orientation``, where it denotes the minus strand.
    """
    key = {
        bound: f"{bound}_position_on_the_genomic_accession"
        for bound in ("start", "end")
    }
    columns = {
        **typed_columns("bigint", "GeneID", "#tax_id"),
        **typed_columns("string", "status", "RNA_nucleotide_accession.version"),
        **typed_columns(
            "string",
            "protein_accession.version",
            "genomic_nucleotide_accession.version",
        ),
        **typed_columns("string", *key.values(), "orientation", "assembly", "Symbol"),
    }
    # Copy the position columns and drop the originals so start and end come last in the schema.
    position_cols = list(key.values())
    steps = [partial(drop_columns, names=position_cols), sanitize_dots]
    table = Table(
        "gene2refseq",
        TextFormat(null_marker="-", marker_exempt=("orientation",)),
        columns,
        key,
        keep_source=position_cols,
        steps=[*steps, to_one_based] if zero_based else steps,
    )
    return Dataset.of(table)


def hgnc() -> Dataset:
    """HGNC-approved gene names."""
    columns = {
        **typed_columns("string", "hgnc_id", "symbol", "name", "prev_symbol"),
        "date_modified": "date",
        "entrez_id": "bigint",
    }
    text_format = TextFormat(null_marker=".")
    return Dataset.of(Table("hgnc", text_format, columns, layout=Layout.SINGLE_FILE))


def midb() -> Dataset:
    """Genes with their associated diseases and modes of inheritance."""
    columns = {
        **typed_columns("string", "gene", "disease", "inheritance"),
        "evidence_count": "int",
    }
    text_format = TextFormat(",", null_marker=".")
    return Dataset.of(Table("midb", text_format, columns, layout=Layout.SINGLE_FILE))


def morbid_genes() -> Dataset:
    """The MorbidGenes list of disease genes."""
    columns = {
        "Gene Symbol": "string",
        "Morbid Score": "double",
        "Pathogenic (count, all)": "int",
        **typed_columns("string", "Sources; curated", "Panel=core"),
    }
    table = Table(
        "morbid_genes",
        TextFormat(","),
        columns,
        steps=[sanitize_each],
        layout=Layout.SINGLE_FILE,
    )
    return Dataset.of(table)


def rvis() -> Dataset:
    """Residual variation intolerance scores; lower scores indicate more intolerant genes."""
    columns = {
        "GENE": "string",
        **typed_columns("double", "RVIS", "RVIS_percentile", "OE_ratio"),
    }
    text_format = TextFormat(null_marker="NA")
    return Dataset.of(Table("rvis", text_format, columns, layout=Layout.SINGLE_FILE))


def gencc() -> Dataset:
    """GenCC's gene-disease validity submissions, each flattened to one line."""
    columns = {
        **typed_columns("string", "uuid", "gene_symbol", "disease_title"),
        **typed_columns("string", "classification_title", "submitter_title"),
        "submitted_as_date": "date",
        "notes": "string",
    }
    text_format = TextFormat(multiline=True, all_quoted=True)
    return Dataset.of(Table("gencc", text_format, columns, steps=[flatten_newlines]))
