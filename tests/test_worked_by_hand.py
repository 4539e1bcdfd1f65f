"""Test each analysis on small synthetic inputs against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from locuslake.cookbook import expressions, reading
from locuslake.errors import MissingInputError
from locuslake.jobs import JOBS
from locuslake.plans import (
    annotation,
    clinical,
    evidence,
    genes,
    key_checks,
    predictors,
    regulatory,
)
from locuslake.sources.landing import SCHEMAS
from tests.helpers import assert_rows, make_tar, make_tsv, write_files
from tests.odd_tables import write_landing_table

WINTER, SPRING, SUMMER = (date(2024, month, 8) for month in (1, 4, 7))


@pytest.fixture
def folder_with(tmp_path):
    """Return a factory that writes landing rows and provider ``files``; other tables are empty."""

    def make_input_folder(files=None, **tables):
        for name in SCHEMAS:
            write_landing_table(tmp_path, name, tables.get(name, []))
        return write_files(tmp_path, files or {})

    return make_input_folder


def variant(key, **fields):
    """Build a landing row from a variant key such as ``chr1 5 A G``."""
    chrom, position, ref, alt = key.split()
    alleles = {"ref_allele": ref, "alt_allele": alt}
    return {"chrom": chrom, "pos": position, "start_pos": position, **alleles, **fields}


def make_clinical_records(*rows):
    """Build ClinVar records from (variation ID, release, significance, key) tuples in arrival order."""
    return [
        variant(
            key,
            record_id=n,
            variation_id=variation_id,
            release_date=release,
            clnsig=clnsig,
        )
        | {"received_at": datetime(2024, 9, 1, n)}
        for n, (variation_id, release, clnsig, key) in enumerate(rows)
    ]


CLINICAL_HISTORY = make_clinical_records(
    (1, WINTER, "Benign", "1 5 A G"),
    (1, SPRING, "Pathogenic", "1 5 A G"),
    (1, SPRING, "Benign", "1 5 A G"),
    (1, SUMMER, "Pathogenic", "chr1 5 A G"),
    (2, WINTER, "Benign", "1 6 A G"),
    (2, SUMMER, "Benign", "1 6 A G"),
    (3, SPRING, "Benign", "1 7 A G"),
    (3, SUMMER, "Pathogenic", "1 8 A G"),
)


def test_clinvar_release_diff(spark, folder_with):
    expected = [
        (SPRING, 2, "removed", "Benign", None),
        (SPRING, 3, "added", None, "Benign"),
        (SUMMER, 1, "reclassified", "Benign", "Pathogenic"),
        (SUMMER, 2, "added", None, "Benign"),
        (SUMMER, 3, "moved", "Benign", "Pathogenic"),
    ]
    folder = folder_with(clinvar_records=CLINICAL_HISTORY)
    assert_rows(clinical.clinvar_release_diff(spark, folder), expected)


def test_clinvar_history_validity_periods(spark, folder_with):
    expected = [
        (1, WINTER, SUMMER, "Benign", 2),
        (1, SUMMER, None, "Pathogenic", 1),
        (2, WINTER, SPRING, "Benign", 1),
        (2, SUMMER, None, "Benign", 1),
        (3, SPRING, SUMMER, "Benign", 1),
        (3, SUMMER, None, "Pathogenic", 1),
    ]
    assert_rows(
        clinical.clinvar_history(spark, folder_with(clinvar_records=CLINICAL_HISTORY)),
        expected,
    )


def test_annotated_variants(spark, folder_with):
    folder = folder_with(
        dbnsfp_variants=[
            variant("1 5 A G", cadd_phred="3", revel_score="."),
            variant("1 5 A G", cadd_phred="20", revel_score="0.5"),
            variant("M 5 A G", cadd_phred="1"),
        ],
        allele_frequencies=[
            variant("chr1 5.0 A G", cohort="gnomad", af="0.25"),
            variant("1 9 A G", cohort="allofus", af="0.5"),
        ],
        missense_scores=[
            variant("chr2 1 C T", file_set="hg38", am_pathogenicity="0.75")
        ],
        clinvar_records=make_clinical_records(
            (4, WINTER, "old", "1 5 A G"), (9, SPRING, "b|a||b", "1 5 A G")
        ),
    )
    expected = [
        ("1", 5, "A", "G", 20.0, 0.5, 0.25, None, 9, ["a", "b"]),
        ("2", 1, "C", "T", None, None, None, 0.75, None, []),
    ]
    assert_rows(annotation.annotate_variants(spark, folder), expected)


def test_pooled_frequencies(spark, folder_with):
    counts = [
        ("gnomad", 1, 10),
        ("gnomad", 4, 5),
        ("allofus", 3, 6),
        ("regeneron", 9, 8),
    ]
    rows = [
        variant("1 5 A G", cohort=name, ac=str(ac), an=str(an))
        for name, ac, an in counts
    ]
    pooled_df = annotation.pooled_frequencies(
        spark, folder_with(allele_frequencies=rows)
    )
    assert_rows(pooled_df, [("1", 5, "A", "G", 2, 4, 16, 0.25, "allofus")])


def test_predictor_accuracy(spark, folder_with):
    cases = [
        ("Pathogenic", "D"),
        ("Pathogenic", "D"),
        ("Pathogenic", "T"),
        ("Benign", "T"),
    ]
    keyed_cases = [
        (f"1 {n} A G", *case) for n, case in enumerate([*cases, ("Uncertain", "D")])
    ]
    folder = folder_with(
        dbnsfp_variants=[
            variant(key, vep_canonical="YES", sift_pred=pred)
            for key, _, pred in keyed_cases
        ],
        clinvar_records=make_clinical_records(
            *((1, WINTER, clnsig, key) for key, clnsig, _ in keyed_cases)
        ),
    )
    accuracy_df = predictors.predictor_accuracy(spark, folder).filter("tp > 0")
    assert_rows(
        accuracy_df,
        [(name, 2, 0, 1, 1, 2 / 3, 1.0) for name in ("sift_pred", "consensus")],
    )


def test_resolves_gene_symbols(spark, folder_with):
    gene_rows = [
        (1, 9606, "AB", "OLD|BOTH"),
        (2, 9606, "CD", "AB| both"),
        (3, 10090, "MOUSE", "-"),
    ]
    folder = folder_with(
        gene_records=[
            dict(zip(("gene_id", "taxon", "symbol", "synonyms"), row))
            for row in gene_rows
        ],
        dbnsfp_variants=[
            {"genename": name} for name in ("ab", "ab", "OLD", "BOTH", "MOUSE", ".")
        ],
    )
    expected = [
        ("ab", 2, "symbol", 1, 1),
        ("OLD", 1, "alias", 1, 1),
        ("BOTH", 1, "alias", 2, None),
        ("MOUSE", 1, "none", 0, None),
    ]
    assert_rows(genes.resolve_gene_symbols(spark, folder), expected)


def test_distinguishes_refuted_from_unlisted_genes(spark, folder_with):
    gencc_rows = ("A¦Limited", "a¦Strong", "A¦Refuted", "B¦Refuted")
    files = {
        "gencc": make_tsv("gene_symbol¦classification_title", *gencc_rows),
        "midb": make_tsv("gene,disease", "A,x", "A,y", "A,x", "C,x"),
        "morbid_genes": make_tsv("Gene Symbol,Morbid Score", "A,2"),
        "panelapp_folder/heart.tsv": make_tsv("Gene Symbol", " A ", "A"),
        "cosmic_gene_census": make_tsv(
            "Gene Symbol,Entrez GeneId,Tier", "C,1,2", "C,1,1"
        ),
    }
    expected = [
        ("A", 4, "Strong", ["Refuted"], 2, 2.0, 1, None),
        ("B", 1, None, ["Refuted"], None, None, None, None),
        ("C", 2, None, None, 1, None, None, 1),
    ]
    assert_rows(genes.gene_disease_evidence(spark, folder_with(files)), expected)


def test_transition_ratios(spark, folder_with):
    keys = ("1 1 A G", "chr1 1 A G", "1 2 C T", "1 3 G A", "1 4 A C", "1 5 G T")
    keys += ("1 6 A AG", "M 7 A G")
    folder = folder_with(dbnsfp_variants=list(map(variant, keys)))
    assert_rows(key_checks.transition_ratios(spark, folder), [("dbnsfp", 3, 2, 1.5)])


def test_assay_concordance(spark, folder_with):
    assay_rows = ("1,1,A,G,0", "1,1,A,G,2", "1,2,A,G,2", "1,3,A,G,3", "1,4,A,G,NA")
    folder = folder_with(
        {
            "clinmave/variants_AB.csv": make_tsv(
                "Chrom,Position,Ref,Alt,Functional score", *assay_rows
            )
        },
        dbnsfp_variants=[
            variant(f"1 {pos} A G", cadd_phred=score)
            for pos, score in enumerate("1149", 1)
        ],
    )
    assert_rows(
        predictors.assay_concordance(spark, folder), [("AB", 3, math.sqrt(3) / 2)]
    )


def test_mutations_in_open_chromatin(spark, folder_with):
    header = "GENOMIC_MUTATION_ID¦SAMPLE_NAME¦CHROMOSOME¦GENOME_START¦GENOME_STOP"
    records = (
        "m1¦s1¦1¦11¦11",
        "m1¦s2¦1¦11¦11",
        "m2¦s1¦1¦30¦35",
        "m3¦s3¦1¦10¦10",
        "m4¦s4¦2¦11¦11",
    )
    folder = folder_with(
        {
            "cosmic_noncoding": make_tsv(
                f"{header}¦GENOMIC_WT_ALLELE¦GENOMIC_MUT_ALLELE", *records
            )
        },
        dnase_clusters=[
            {"chrom": "chr1", "chrom_start": n, "chrom_end": n + 10} for n in (10, 20)
        ],
    )
    assert_rows(
        regulatory.open_chromatin_mutations(spark, folder), [("1", 11, 30, 2, 2)]
    )


def make_bed_rows(*intervals, **fields):
    """Build landing rows from (chromosome, 0-based start, end) intervals."""
    return [
        dict(zip(("chrom", "chrom_start", "chrom_end"), interval), **fields)
        for interval in intervals
    ]


def test_dnase_overlap_merges_intervals_and_ignores_invalid_rows(spark, folder_with):
    invalid_intervals = [
        (None, 0, 99),
        ("chr1", None, 99),
        ("chr1", 0, None),
        ("1", 70, 70),
        ("1", 90, 0),
    ]
    valid_intervals = [
        ("chr1", 0, 10),
        ("chr1", 0, 10),
        ("1", 0, 4),
        ("1", 10, 20),
        ("chr2", 0, 20),
    ]
    folder = folder_with(
        chromatin_segments=[
            *make_bed_rows(
                *valid_intervals,
                *invalid_intervals,
                file_name="a",
                state_name="Enhancer",
            ),
            *make_bed_rows(*invalid_intervals, file_name="a", state_name="Promoter"),
            *make_bed_rows(*valid_intervals, file_name="a", state_name="."),
            *make_bed_rows(*valid_intervals, file_name="a"),
            *make_bed_rows(*valid_intervals, state_name="Enhancer"),
            *make_bed_rows(("chr3", 0, 5), file_name="b", state_name="Enhancer"),
            *make_bed_rows(("chr1", 0, 10**12), file_name="b", state_name="Repressed"),
        ],
        dnase_clusters=make_bed_rows(
            *[("chr1", 5, 12)] * 2,
            ("1", 8, 15),
            ("1", 10**6, 10**7),
            *invalid_intervals,
        ),
    )
    expected = [
        ("a", "Enhancer", 40, 10, 0.25),
        ("b", "Enhancer", 5, 0, 0.0),
        ("b", "Repressed", 10**12, 9_000_010, 9_000_010 / 10**12),
    ]
    assert_rows(regulatory.dnase_state_overlap(spark, folder), expected)


@pytest.mark.parametrize(
    "spans", [[], [("chr1", 0, 10)]], ids=["no segment", "one segment"]
)
def test_dnase_overlap_is_zero_without_clusters(spark, folder_with, spans):
    folder = folder_with(
        chromatin_segments=make_bed_rows(*spans, file_name="a", state_name="Enhancer")
    )
    expected = [("a", "Enhancer", 10, 0, 0.0)] * len(spans)
    assert_rows(regulatory.dnase_state_overlap(spark, folder), expected)


def test_classifications_match_on_dash_notation_keys(spark, folder_with):
    key_header = "#Chr¦Start¦End¦Ref¦Alt"
    hgmd_tsv = make_tsv(
        f"{key_header}¦HGMD2024Q1_CLASS",
        "chr1¦6¦6¦G¦-¦DM",
        "1¦20¦20¦A¦G¦DP",
        "M¦1¦1¦A¦G¦DM",
    )
    intervar_rows = (
        "1¦6¦6¦G¦-¦Likely benign",
        "1¦20¦20¦A¦G¦Unsure",
        "1¦30¦30¦A¦G¦.",
        "M¦1¦1¦A¦G¦x",
    )
    folder = folder_with(
        {
            "hgmd/a.tar": make_tar({"hg38_HGMD2024Q1_variant.txt": hgmd_tsv}),
            "intervar": make_tsv(f"{key_header}¦InterVar_automated", *intervar_rows),
        },
        clinvar_records=make_clinical_records(
            (1, SPRING, "Pathogenic|other", "1 5 CG C"),
            (2, WINTER, "Pathogenic", "1 20 A G"),
            (3, SPRING, "Benign", "1 30 A G"),
        ),
    )
    expected = [
        ("1", 6, "G", "-", ["Pathogenic"], ["DM"], ["Likely benign"], 2, 1, "conflict"),
        ("1", 20, "A", "G", [], ["DP"], ["Unsure"], 0, 0, "uncertain"),
    ]
    assert_rows(evidence.classification_concordance(spark, folder), expected)


def test_missing_variant_id_yields_null_key(spark, folder_with):
    folder = folder_with({"autopvs1": make_tsv("vcf_id", ".", "chr7-12-A-G")})
    expected = [(None,) * 5, ("chr7-12-A-G", "7", 12, "A", "G")]
    assert_rows(expressions.keys_from_variant_ids(spark, folder), expected)


def test_plain_scan_infers_schema(spark, folder_with):
    folder = folder_with(
        {"intervar": make_tsv("#Chr¦Start¦PVS1", "1¦5¦1", "X¦3000000000¦")}
    )
    df = reading.classifications_with_inferred_types(spark, folder)
    assert df.dtypes == [("#Chr", "string"), ("Start", "bigint"), ("PVS1", "int")]


@pytest.mark.parametrize(
    "name",
    [
        *("hgmd_variant", "olida", "encode_hmm", "allofus_regeneron", "generic_table"),
        *("hgmd_version_diff", "left_align_indels", "nearest_gene"),
        *("stream_clinvar_annotated", "stream_clinvar_reclassified"),
    ],
)
def test_empty_landing_tables_yield_no_rows(spark, folder_with, name):
    assert JOBS[name](spark, folder_with()).collect() == []


def test_analysis_raises_on_missing_source_release(spark, folder_with):
    with pytest.raises(MissingInputError):
        evidence.classification_concordance(spark, folder_with())
