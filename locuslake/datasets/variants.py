"""Definitions of datasets with one record per variant or genomic position."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.datasets.spec import Dataset, Layout, Step, Table, typed_columns
from locuslake.functions.genomic import (
    KEY_TYPES,
    SPAN_KEY,
    VARIANT_KEY,
    parse_variant_id,
)
from locuslake.functions.lists import split_list
from locuslake.functions.paths import key_from_filename
from locuslake.operators.consensus import damage_consensus
from locuslake.operators.filters import filter_canonical, filter_primary_chromosomes
from locuslake.operators.keys import key_first
from locuslake.operators.names import (
    rename_columns,
    sanitize_brackets,
    sanitize_dots,
    sanitize_each,
    select_columns,
)
from locuslake.sources.formats import TextFormat
from locuslake.sources.tables import with_source_file

DOT_NULL_FORMAT = TextFormat(null_marker=".")
HEADERLESS_DOT_NULL_FORMAT = TextFormat(header=False, null_marker=".")
HEADERLESS_COMMENTED_FORMAT = TextFormat(header=False, comment="#")

BIOBANK_COHORTS = ("allofus", "regeneron")

DBNSFP_COLUMNS = {
    **typed_columns("string", "#chr", "pos(1-based)", "ref", "alt", "aaref", "aaalt"),
    "hg19_pos(1-based)": "bigint",
    **typed_columns("string", "genename", "Ensembl_transcriptid", "VEP_canonical"),
    **typed_columns("string", "SIFT_score", "PROVEAN_score"),
    **typed_columns(
        "double", "REVEL_score", "CADD_phred", "GERP++_RS", "phyloP score "
    ),
    **typed_columns("double", "fathmm-XF_coding_score", "gnomAD4.1_joint_AF"),
    **typed_columns(
        "string",
        "SIFT_pred",
        "SIFT4G_pred",
        "Polyphen2_HDIV_pred",
        "Polyphen2_HVAR_pred",
    ),
    **typed_columns(
        "string",
        "LRT_pred",
        "MutationTaster_pred",
        "MutationAssessor_pred",
        "FATHMM_pred",
    ),
    **typed_columns(
        "string", "PROVEAN_pred", "MetaSVM_pred", "PrimateAI_pred", "AlphaMissense_pred"
    ),
    "Aloft_pred": "string",
}

# The five leading columns of files in ANNOVAR format.
ANNOVAR_KEY = dict(zip(SPAN_KEY, ("#Chr", "Start", "End", "Ref", "Alt")))
FREQUENCY_COLUMNS = {
    **typed_columns("string", *ANNOVAR_KEY.values()),
    **typed_columns("bigint", "ac", "an"),
    **typed_columns("double", "af", "af_afr", "af_eas", "af_nfe"),
}

CLINVAR_NAMES = {
    "ClinVar_Variation_ID": "VariationID",
    "CLINVAR_CLNSIG": "clin_sig",
    "CLINVAR_CLNDN": "conditions",
    "CLINVAR_GENEINFO": "geneinfo",
}

CHROMOSOME_KEY = {"chromosome": "chromosome"}


def _variant_key(*source_columns: str) -> dict[str, str]:
    return dict(zip(VARIANT_KEY, source_columns, strict=True))


def _build_dbnsfp_dataset(name: str, keep_dots: bool, *steps: Step) -> Dataset:
    sanitize_steps = [] if keep_dots else [sanitize_dots]
    table = Table(
        name,
        DOT_NULL_FORMAT,
        DBNSFP_COLUMNS,
        key=_variant_key("#chr", "pos(1-based)", "ref", "alt"),
        steps=[*sanitize_steps, partial(sanitize_brackets, trim=True), *steps],
        layout=Layout.BY_CHROMOSOME,
    )
    return Dataset("dbnsfp", [table])


def dbnsfp_variant(keep_dots: bool = False) -> Dataset:
    """All dbNSFP coding substitutions with all predictor scores.

    ``keep_dots`` preserves dots in column names, matching tables built from the 4.x releases.
    """
    return _build_dbnsfp_dataset("dbnsfp_variant", keep_dots)


def dbnsfp_consensus(keep_dots: bool = False) -> Dataset:
    """dbNSFP variants on canonical transcripts, with the count of damaging predictions."""
    return _build_dbnsfp_dataset(
        "dbnsfp_consensus", keep_dots, filter_canonical, damage_consensus
    )


def _select_clinvar_columns(df: DataFrame) -> DataFrame:
    renamed_df = rename_columns(df, CLINVAR_NAMES)
    selected_df = select_columns(renamed_df, [*VARIANT_KEY, *CLINVAR_NAMES.values()])
    return selected_df.withColumn("clin_sig", split_list("clin_sig", "|"))


def clinvar() -> Dataset:
    """ClinVar assertions on the primary chromosomes, with clinical significance as an array."""
    columns = {
        **typed_columns("string", *VARIANT_KEY, *CLINVAR_NAMES, "CLINVAR_CLNREVSTAT"),
        "ClinVar_Variation_ID": "bigint",
    }
    steps = [filter_primary_chromosomes, _select_clinvar_columns]
    key = _variant_key(*VARIANT_KEY)
    return Dataset.of(Table("clinvar", TextFormat(), columns, key, steps=steps))


def intervar() -> Dataset:
    """InterVar automated classifications on the primary chromosomes."""
    columns = {
        **typed_columns("string", *ANNOVAR_KEY.values(), "InterVar_automated"),
        **typed_columns("int", "PVS1", "PM2", "BA1"),
    }
    steps = [filter_primary_chromosomes]
    return Dataset.of(
        Table("intervar", TextFormat(), columns, ANNOVAR_KEY, steps=steps)
    )


def gnomad() -> Dataset:
    """gnomAD allele frequencies, retaining ``Ref`` and ``Alt`` alongside the key columns."""
    table = Table(
        "gnomad",
        DOT_NULL_FORMAT,
        FREQUENCY_COLUMNS,
        ANNOVAR_KEY,
        keep_source=["Ref", "Alt"],
        steps=[key_first],
    )
    return Dataset.of(table)


def _with_cohort(df: DataFrame, cohort: str) -> DataFrame:
    return df.select(F.lit(cohort).alias("cohort"), "*")


def allofus_regeneron(cohort: str = "") -> Dataset:
    """All of Us and Regeneron allele frequencies on the primary chromosomes, one table per cohort.

    If ``cohort`` is set, all files are assigned to it. Otherwise each file name must contain
    exactly one of the cohort names.
    """
    globs = {cohort: "*"} if cohort else {name: f"*{name}*" for name in BIOBANK_COHORTS}
    tables = [
        Table(
            name,
            TextFormat(),
            FREQUENCY_COLUMNS,
            ANNOVAR_KEY,
            steps=[filter_primary_chromosomes, partial(_with_cohort, cohort=name)],
            files=glob,
        )
        for name, glob in globs.items()
    ]
    return Dataset("allofus_regeneron", tables, names_decide=not cohort)


def annovar_genome() -> Dataset:
    """ANNOVAR genome-wide gene-region annotations, read from per-chromosome files."""
    key = {**ANNOVAR_KEY, "chromosome": "Chr"}
    columns = typed_columns("string", *key.values(), "Func", "Gene", "ExonicFunc")
    table = Table(
        "annovar_genome", DOT_NULL_FORMAT, columns, key, layout=Layout.BY_CHROMOSOME
    )
    return Dataset.of(table)


def cadd_splice() -> Dataset:
    """CADD splice scores, read from headerless per-chromosome files."""
    table = Table(
        "cadd_splice",
        HEADERLESS_DOT_NULL_FORMAT,
        {**KEY_TYPES, "CADD_splice": "double"},
        CHROMOSOME_KEY,
        layout=Layout.BY_CHROMOSOME,
    )
    return Dataset.of(table)


def mutformer() -> Dataset:
    """MutFormer missense scores, read from headerless files."""
    columns = {**KEY_TYPES, "MutFormer_score": "double"}
    return Dataset.of(
        Table("mutformer", HEADERLESS_DOT_NULL_FORMAT, columns, CHROMOSOME_KEY)
    )


def remm() -> Dataset:
    """ReMM per-position regulatory scores, with no allele columns."""
    columns = {"chromosome": "string", "start": "bigint", "probability": "double"}
    return Dataset.of(
        Table("remm", HEADERLESS_COMMENTED_FORMAT, columns, CHROMOSOME_KEY)
    )


def _with_assayed_gene(df: DataFrame) -> DataFrame:
    return with_source_file(df, "source_file").withColumn(
        "gene_name", key_from_filename("source_file", r"variants_(.*)\.csv\z")
    )


def clinmave() -> Dataset:
    """ClinMAVE functional assays, one file per gene. The gene is parsed from the file name."""
    key = _variant_key("Chrom", "Position", "Ref", "Alt")
    table = Table(
        "clinmave",
        TextFormat(",", nan_marker="NA"),
        {
            **typed_columns(
                "string", "Identifier", *key.values(), "Molecular consequence"
            ),
            "Functional score": "double",
            "Assay; type": "string",
        },
        key,
        steps=[
            filter_primary_chromosomes,
            key_first,
            sanitize_each,
            _with_assayed_gene,
        ],
        files="*.csv",
    )
    return Dataset.of(table, file_by_file=True)


def cosmic_noncoding() -> Dataset:
    """COSMIC non-coding mutations, one record per sample, with both key and source columns."""
    retained_columns = (
        "GENOME_START",
        "GENOME_STOP",
        "GENOMIC_WT_ALLELE",
        "GENOMIC_MUT_ALLELE",
    )
    table = Table(
        "cosmic_noncoding",
        TextFormat(),
        typed_columns(
            "string",
            "GENOMIC_MUTATION_ID",
            "SAMPLE_NAME",
            "CHROMOSOME",
            *retained_columns,
            "ZYGOSITY",
        ),
        key=dict(zip(SPAN_KEY, ("CHROMOSOME", *retained_columns))),
        keep_source=retained_columns,
        steps=[key_first],
    )
    return Dataset.of(table)


def _key_from_vcf_id(df: DataFrame) -> DataFrame:
    return key_first(df.withColumns(parse_variant_id("vcf_id")))


def autopvs1() -> Dataset:
    """AutoPVS1 loss-of-function evidence. The key is parsed from each record's variant ID."""
    table = Table(
        "autopvs1",
        DOT_NULL_FORMAT,
        typed_columns(
            "string", "vcf_id", "SYMBOL", "Feature", "consequence", "strength"
        ),
        parsed_key=_key_from_vcf_id,
        steps=[partial(rename_columns, mapping={"SYMBOL": "symbol"})],
        layout=Layout.BY_CHROMOSOME,
    )
    return Dataset.of(table)


def _build_alphamissense_dataset(name: str, *id_columns: str) -> Dataset:
    columns = {
        **typed_columns(
            "string", *VARIANT_KEY, "genome", *id_columns, "protein_variant"
        ),
        "am_pathogenicity": "double",
        "am_class": "string",
    }
    return Dataset.of(
        Table(name, HEADERLESS_COMMENTED_FORMAT, columns, _variant_key(*VARIANT_KEY))
    )


def alphamissense_hg38() -> Dataset:
    """AlphaMissense scores on canonical transcripts."""
    return _build_alphamissense_dataset(
        "alphamissense_hg38", "uniprot_id", "transcript_id"
    )


def alphamissense_isoforms() -> Dataset:
    """AlphaMissense scores on all isoforms, one record per variant and transcript."""
    return _build_alphamissense_dataset("alphamissense_isoforms", "transcript_id")


def primateai_3d() -> Dataset:
    """PrimateAI-3D structure-based scores. The source ``gene_name`` is actually a transcript ID."""
    key = _variant_key("chr", "pos", "non_flipped_ref", "non_flipped_alt")
    table = Table(
        "primateai_3d",
        TextFormat(",", null_marker="."),
        {
            **typed_columns("string", *key.values(), "gene_name"),
            **typed_columns("double", "score_PAI3D", "percentile_PAI3D"),
        },
        key,
        steps=[partial(rename_columns, mapping={"gene_name": "ensembl_transcript_ID"})],
    )
    return Dataset.of(table)


def promoterai() -> Dataset:
    """PromoterAI signed scores for variants near transcription start sites."""
    key = _variant_key("chrom", "pos", "ref", "alt")
    columns = {
        **typed_columns("string", *key.values(), "gene"),
        "strand": "int",
        "tss_pos": "bigint",
        "promoterAI": "float",
    }
    return Dataset.of(Table("promoterai", DOT_NULL_FORMAT, columns, key))
