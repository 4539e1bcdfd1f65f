"""Read releases from the input folder, stored either as provider files or in landing tables.

A release named ``clinvar`` is read from ``<folder>/clinvar`` if that file or folder exists.
Otherwise it is read from the landing tables, ``<folder>/<table>.parquet``. Two of these store raw
files, as one row per line or per file. The others store provider data with one column per field.
"""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from locuslake.functions.paths import has_suffix, matches_glob
from locuslake.functions.sqltext import literal, quoted
from locuslake.runtime import filesystem
from locuslake.sources.deliveries import (
    Delivery,
    NumberedLines,
    ArchiveFiles,
    WholeFiles,
)
from locuslake.sources.files import list_files, open_files
from locuslake.sources.formats import TextFormat
from locuslake.sources.headers import SOURCE_COLUMN
from locuslake.sources.packed import GZIP_EXTENSIONS, TAR_EXTENSIONS

SCHEMAS = {
    "release_lines": "file_path string, line_no bigint, dataset string, line_text string",
    "release_files": "file_path string, dataset string, file_bytes binary",
    "dbnsfp_variants": """
        chrom string, pos string, ref_allele string, alt_allele string, aaref string, aaalt string,
        hg19_pos string, genename string, ensembl_transcriptid string, vep_canonical string,
        sift_score string, provean_score string, revel_score string, cadd_phred string,
        gerp_rs string, phylop_score string, fathmm_xf_coding_score string, joint_af string,
        sift_pred string, sift4g_pred string, polyphen2_hdiv_pred string,
        polyphen2_hvar_pred string, lrt_pred string, mutationtaster_pred string,
        mutationassessor_pred string, fathmm_pred string, provean_pred string, metasvm_pred string,
        primateai_pred string, alphamissense_pred string, aloft_pred string""",
    "clinvar_records": """
        record_id bigint, variation_id bigint, release_date date, received_at timestamp_ntz,
        chrom string, pos string, ref_allele string, alt_allele string,
        clnsig string, clndn string, geneinfo string, clnrevstat string""",
    "allele_frequencies": """
        cohort string, chrom string, start_pos string, end_pos string, ref_allele string,
        alt_allele string, ac string, an string, af string,
        af_afr string, af_eas string, af_nfe string""",
    "missense_scores": """
        file_set string, chrom string, pos string, ref_allele string, alt_allele string,
        genome string, uniprot_id string, transcript_id string, protein_variant string,
        am_pathogenicity string, am_class string""",
    "chromatin_segments": """
        file_name string, bin int, chrom string, chrom_start bigint, chrom_end bigint,
        state_name string, score int, strand string, thick_start int, thick_end int,
        item_rgb string""",
    "dnase_clusters": """
        bin int, chrom string, chrom_start bigint, chrom_end bigint, cluster_name string,
        score int, source_count int, source_ids string, source_scores string""",
    "gene_records": """
        gene_id bigint, taxon bigint, symbol string, synonyms string, chrom string,
        map_location string, description string, type_of_gene string""",
    "refseq_mappings": """
        gene_id bigint, taxon bigint, refseq_status string, rna_accession string,
        protein_accession string, genomic_accession string, start_pos string, end_pos string,
        orientation string, assembly string, symbol string""",
    "reference_sequence": "chrom string, seq_start bigint, bases string",
    "indel_calls": """
        laboratory string, chrom string, pos string, ref_allele string, alt_allele string""",
    "phenotype_terms": "term_id string, term_name string, parent_ids string",
    "gene_phenotypes": """
        gene_id bigint, gene_symbol string, term_id string, term_name string, frequency string,
        disease_id string""",
}


@dataclass(frozen=True)
class FieldTable:
    """The landing table and column mapping for a pre-parsed release.

    Attributes:
        table: The landing table name.
        columns: Maps provider headers to landing columns. Unlisted headers are lowercased.
        tag_column: The column that identifies each row's provider or source file.
        tags: The ``tag_column`` values that belong to this release; empty selects all rows.
    """

    table: str
    columns: Mapping[str, str]
    tag_column: str | None = None
    tags: tuple[str, ...] = ()

    def column_of(self, header: str) -> str:
        """Return the landing column name for a provider header."""
        return self.columns.get(header, header.lower())

    def provider_fields(
        self, landing_df: DataFrame, headers: Sequence[str]
    ) -> DataFrame:
        """Filter the landing table to this release and alias columns to the provider's headers."""
        if self.tags:
            landing_df = landing_df.filter(landing_df[self.tag_column].isin(*self.tags))
        return landing_df.selectExpr(
            *(f"{self.column_of(header)} AS {quoted(header)}" for header in headers),
            f"{self.tag_column or literal(self.table)} AS {SOURCE_COLUMN}",
        )


_VARIANT_COLUMN_MAP = {
    "chromosome": "chrom",
    "start": "pos",
    "reference": "ref_allele",
    "alternate": "alt_allele",
}
_SPAN_COLUMN_MAP = {
    "#Chr": "chrom",
    "Start": "start_pos",
    "End": "end_pos",
    "Ref": "ref_allele",
    "Alt": "alt_allele",
}
_BED_COLUMN_MAP = {"chromosome": "chrom", "start": "chrom_start", "end": "chrom_end"}
_GENE = {"GeneID": "gene_id", "#tax_id": "taxon"}

FIELD_TABLES = {
    "dbnsfp": FieldTable(
        "dbnsfp_variants",
        {
            "#chr": "chrom",
            "pos(1-based)": "pos",
            "ref": "ref_allele",
            "alt": "alt_allele",
            "hg19_pos(1-based)": "hg19_pos",
            "GERP++_RS": "gerp_rs",
            "phyloP score ": "phylop_score",
            "fathmm-XF_coding_score": "fathmm_xf_coding_score",
            "gnomAD4.1_joint_AF": "joint_af",
        },
    ),
    "clinvar": FieldTable(
        "clinvar_records",
        {
            **_VARIANT_COLUMN_MAP,
            "ClinVar_Variation_ID": "variation_id",
            "CLINVAR_CLNSIG": "clnsig",
            "CLINVAR_CLNDN": "clndn",
            "CLINVAR_GENEINFO": "geneinfo",
            "CLINVAR_CLNREVSTAT": "clnrevstat",
        },
    ),
    "gnomad": FieldTable("allele_frequencies", _SPAN_COLUMN_MAP, "cohort", ("gnomad",)),
    "allofus_regeneron": FieldTable(
        "allele_frequencies", _SPAN_COLUMN_MAP, "cohort", ("allofus", "regeneron")
    ),
    "alphamissense_hg38": FieldTable(
        "missense_scores", _VARIANT_COLUMN_MAP, "file_set", ("hg38",)
    ),
    "alphamissense_isoforms": FieldTable(
        "missense_scores", _VARIANT_COLUMN_MAP, "file_set", ("isoforms",)
    ),
    "encode_hmm": FieldTable(
        "chromatin_segments",
        {
            **_BED_COLUMN_MAP,
            "name": "state_name",
            "thickStart": "thick_start",
            "thickEnd": "thick_end",
            "itemRgb": "item_rgb",
        },
        tag_column="file_name",
    ),
    "encode_dnase": FieldTable(
        "dnase_clusters",
        {
            **_BED_COLUMN_MAP,
            "name": "cluster_name",
            "sourceCount": "source_count",
            "sourceIds": "source_ids",
            "sourceScores": "source_scores",
        },
    ),
    "gene_info": FieldTable("gene_records", {**_GENE, "chromosome": "chrom"}),
    "gene2refseq": FieldTable(
        "refseq_mappings",
        {
            **_GENE,
            "status": "refseq_status",
            "RNA_nucleotide_accession.version": "rna_accession",
            "protein_accession.version": "protein_accession",
            "genomic_nucleotide_accession.version": "genomic_accession",
            "start_position_on_the_genomic_accession": "start_pos",
            "end_position_on_the_genomic_accession": "end_pos",
        },
    ),
}

# Releases stored as whole files. Those in neither this set nor FIELD_TABLES are stored as lines.
WHOLE_FILE_RELEASES = frozenset(
    {
        "clinmave",
        "esm_scores",
        "gencc",
        "generic",
        "green_db",
        "hgmd",
        "hpo",
        "panelapp",
    }
)


class LandedFields(Delivery):
    """A release stored in a landing table with one column per field."""

    def __init__(self, landing_df: DataFrame, layout: FieldTable) -> None:
        super().__init__(landing_df.sparkSession)
        self._landed = landing_df
        self._layout = layout

    def fields(
        self, fmt: TextFormat, files: str = "*", names: Sequence[str] = ()
    ) -> DataFrame:
        df = self._layout.provider_fields(self._landed, names)
        if files != "*":
            df = self._require_any(df.filter(matches_glob(SOURCE_COLUMN, files)), files)
        if fmt.comment:
            is_comment = f"startswith({quoted(names[0])}, {literal(fmt.comment)})"
            df = df.filter(f"{is_comment} IS NOT TRUE")
        return df

    def scan(self) -> DataFrame:
        return self._landed

    def file_paths(self) -> DataFrame:
        return self._layout.provider_fields(self._landed, headers=())


def landing_types(name: str) -> dict[str, str]:
    """Return a mapping of column name to data type for a landing table."""
    return dict(column_ddl.split() for column_ddl in SCHEMAS[name].split(","))


def landing_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a landing table with an explicit schema, so no files are opened during planning."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(input_dir, f"{name}.parquet")
    )


def landed_files(spark: SparkSession, input_dir: str, release: str) -> DataFrame:
    """Read a release's files as ``file_bytes`` and ``file_path`` (relative to ``input_dir``)."""
    path = posixpath.join(input_dir, release)
    if filesystem.exists(spark, path):
        relative_path = (
            f"substring(path, {len(filesystem.qualify_path(spark, path)) + 1})"
        )
        return list_files(spark, path).selectExpr(
            f"concat({literal(release)}, {relative_path}) AS file_path",
            "content AS file_bytes",
        )
    files = landing_table(spark, input_dir, "release_files")
    return files.filter(f"dataset = {literal(release)}").drop("dataset")


def build_file_delivery(files: DataFrame, members: Sequence[str] = ("*",)) -> Delivery:
    """Build a delivery from ``file_path`` and ``file_bytes`` rows, unpacking them if needed."""
    if files.filter(
        has_suffix("file_path", GZIP_EXTENSIONS + TAR_EXTENSIONS)
    ).isEmpty():
        return WholeFiles(files)
    # Compressed data is cheap to shuffle and expensive to decompress, so rebalance first.
    return ArchiveFiles(files.hint("rebalance"), members)


def open_delivery(
    spark: SparkSession,
    input_dir: str,
    release: str,
    file_by_file: bool = False,
    members: Sequence[str] = ("*",),
) -> Delivery:
    """Open a release from its files in ``input_dir``, falling back to the landing tables."""
    path = posixpath.join(input_dir, release)
    if filesystem.exists(spark, path):
        return open_files(spark, path, file_by_file, members)
    if release in FIELD_TABLES:
        layout = FIELD_TABLES[release]
        return LandedFields(landing_table(spark, input_dir, layout.table), layout)
    if release in WHOLE_FILE_RELEASES:
        return build_file_delivery(landed_files(spark, input_dir, release), members)
    lines = landing_table(spark, input_dir, "release_lines")
    return NumberedLines(lines.filter(f"dataset = {literal(release)}"))
