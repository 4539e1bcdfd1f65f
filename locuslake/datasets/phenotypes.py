"""Disease and phenotype dataset definitions."""

from functools import partial

from locuslake.datasets.spec import Dataset, Table, typed_columns
from locuslake.operators.names import rename_columns, sanitize_each
from locuslake.sources.formats import TextFormat

# For each of OLIDA's files, the columns that follow "Entry Id".
OLIDA_COLUMNS = {
    "Combination": {
        **typed_columns("string", "Associated Variants", "Disease Name"),
        "Final Score": "int",
    },
    "Disease": typed_columns("string", "Disease Name"),
    "GeneCombination": {"Genes": "string", "Final Score": "int"},
    "Reference": typed_columns("string", "Title, Year"),
    "Gene": typed_columns("string", "Gene Name", "Chromosome"),
    "CNV": typed_columns("string", "Gene Name", "Chromosome", "Genomic Position Hg38"),
    "SMALLVARIANT": typed_columns(
        "string",
        "Gene Name",
        "Chromosome",
        "Genomic Position Hg38",
        "Ref Allele",
        "Alt Allele",
    ),
}
OLIDA_KEY = {
    "chromosome": "Chromosome",
    "start": "Genomic Position Hg38",
    "reference": "Ref Allele",
    "alternate": "Alt Allele",
}


def hpo_annotations() -> Dataset:
    """HPO disease annotations, read verbatim as strings with quotes and empty fields preserved."""
    columns = {
        **typed_columns("string", "database_id", "disease_name", "qualifier", "hpo_id"),
        **typed_columns("string", "evidence", "frequency", "aspect"),
    }
    text_format = TextFormat(comment="#", quoting=False, verbatim=True)
    table = Table("HPO_phenotype.hpoa", text_format, columns, files="phenotype.hpoa")
    return Dataset("hpo", [table], file_by_file=True)


def hpo_tables() -> Dataset:
    """The HPO's gene, disease and ontology tables; all four must be delivered."""
    gene_columns = {"ncbi_gene_id": "bigint", "gene_symbol": "string"}
    term_columns = typed_columns("string", "hpo_id", "hpo_name")
    tables = [
        Table(
            "HPO_genes_to_disease",
            TextFormat(),
            {
                **gene_columns,
                **typed_columns("string", "association_type", "disease_id"),
            },
            files="genes_to_disease.txt",
        ),
        Table(
            "HPO_genes_to_phenotype",
            TextFormat(null_marker="-"),
            {
                **gene_columns,
                **term_columns,
                **typed_columns("string", "frequency", "disease_id"),
            },
            files="genes_to_phenotype.txt",
        ),
        Table(
            "HPO_phenotype_to_genes",
            TextFormat(),
            {**term_columns, **gene_columns, "disease_id": "string"},
            files="phenotype_to_genes.txt",
        ),
        Table(
            "HPO_ontology",
            TextFormat(),
            {**term_columns, "parent_ids": "string"},
            files="hp.tsv",
        ),
    ]
    return Dataset("hpo", tables, tolerated=())


def olida() -> Dataset:
    """OLIDA oligogenic disease tables. All seven input files are required.

    A position can be a range, which yields a null ``start``, so the raw value is kept as
    ``start_raw``.
    """
    position_col = OLIDA_KEY["start"]
    tables = [
        Table(
            f"OLIDA_{stem.lower()}",
            TextFormat(null_marker="N.A."),
            {"Entry Id": "string", **columns},
            key={
                name: source for name, source in OLIDA_KEY.items() if source in columns
            },
            keep_source=[position_col],
            steps=[
                partial(rename_columns, mapping={position_col: "start_raw"}),
                sanitize_each,
            ],
            files=f"{stem}.tsv",
        )
        for stem, columns in OLIDA_COLUMNS.items()
    ]
    return Dataset("olida", tables, tolerated=())
