"""DuckDB reference queries for the release jobs. Archived releases can't be read in SQL."""

from locuslake.operators.consensus_sql import DAMAGE_PRED_COUNT, VERDICTS
from locuslake.sources.landing_sql import (
    HAS_CANONICAL_TRANSCRIPT,
    CLINICAL_RECORDS,
    COMMA,
    DASH,
    DOT,
    FREQUENCIES,
    VARIANT_KEY_SQL,
    MISSENSE_ROWS,
    NO_NULL_MARKER,
    PREDICTOR_ROWS,
    IS_PRIMARY_CHROMOSOME,
    SPAN_KEY_SQL,
    chromosome,
    parse_date,
    file_records,
    integer,
    line_records,
    real,
    span_key,
    text,
    text_fields,
    variant_key,
)

_FIRST_FOUR_FIELDS = ("f[1]", "f[2]", "f[3]", "f[4]")


def _passthrough_columns(null_marker: str, *names: str) -> str:
    """Build a select list that parses text columns without renaming them."""
    return ", ".join(f"{text(name, null_marker)} AS {name}" for name in names)


_DBNSFP_COLUMNS = f"""{VARIANT_KEY_SQL}, {_passthrough_columns(DOT, "aaref", "aaalt")}, {integer("hg19_pos")} AS hg19_pos,
    genename, {_passthrough_columns(DOT, "Ensembl_transcriptid", "VEP_canonical", "SIFT_score", "PROVEAN_score")},
    revel_score AS REVEL_score, cadd_phred AS CADD_phred, gerp_rs AS GERP_RS,
    phylop_score AS phyloP_score, fathmm_xf_coding_score AS fathmm_XF_coding_score,
    {real("joint_af")} AS gnomAD4_1_joint_AF,
    {_passthrough_columns(DOT, "SIFT_pred", "SIFT4G_pred", "Polyphen2_HDIV_pred", "Polyphen2_HVAR_pred")},
    {_passthrough_columns(DOT, "LRT_pred", "MutationTaster_pred", "MutationAssessor_pred", "FATHMM_pred")},
    {_passthrough_columns(DOT, "PROVEAN_pred", "MetaSVM_pred", "PrimateAI_pred", "AlphaMissense_pred")},
    {_passthrough_columns(DOT, "Aloft_pred")}"""

DBNSFP_VARIANT = f"SELECT {_DBNSFP_COLUMNS} FROM {PREDICTOR_ROWS}"

DBNSFP_CONSENSUS = f"""
    SELECT {_DBNSFP_COLUMNS}, {DAMAGE_PRED_COUNT} FROM {VERDICTS} WHERE {HAS_CANONICAL_TRANSCRIPT}"""

CLINVAR = f"""
    SELECT {VARIANT_KEY_SQL}, variation_id AS VariationID, string_split(clnsig, '|') AS clin_sig,
        {text("clndn")} AS conditions, {text("geneinfo")} AS geneinfo
    FROM {CLINICAL_RECORDS} WHERE {IS_PRIMARY_CHROMOSOME}"""

INTERVAR = f"""
    SELECT {span_key(*_FIRST_FOUR_FIELDS, "f[5]")}, {text_fields(6, NO_NULL_MARKER, "InterVar_automated")},
        {integer("f[7]", "INT")} AS PVS1, {integer("f[8]", "INT")} AS PM2,
        {integer("f[9]", "INT")} AS BA1
    FROM {line_records("intervar")} WHERE {IS_PRIMARY_CHROMOSOME}"""

GNOMAD = f"""
    SELECT {SPAN_KEY_SQL}, reference AS "Ref", alternate AS "Alt", ac, an, af, af_afr, af_eas, af_nfe
    FROM {FREQUENCIES} WHERE cohort = 'gnomad'"""

ALLOFUS_REGENERON = f"""
    SELECT * FROM {FREQUENCIES} WHERE cohort IN ('allofus', 'regeneron') AND {IS_PRIMARY_CHROMOSOME}"""

ANNOVAR_GENOME = f"""
    SELECT {span_key(*_FIRST_FOUR_FIELDS, "f[5]", DOT)},
        {text_fields(6, DOT, "Func", "Gene", "ExonicFunc")}
    FROM {line_records("annovar_genome")}"""

CADD_SPLICE = f"""
    SELECT {span_key(*_FIRST_FOUR_FIELDS, "f[5]", DOT)}, {real("f[6]")} AS CADD_splice
    FROM {line_records("cadd_splice", header=False)}"""

MUTFORMER = f"""
    SELECT {span_key(*_FIRST_FOUR_FIELDS, "f[5]", DOT)}, {real("f[6]")} AS MutFormer_score
    FROM {line_records("mutformer", header=False)}"""

REMM = f"""
    SELECT {chromosome("f[1]")} AS chromosome, {integer("f[2]")} AS start,
        {real("f[3]")} AS probability
    FROM {line_records("remm", header=False, comments=True)}"""

CLINMAVE = rf"""
    SELECT {variant_key("f[2]", "f[3]", "f[4]", "f[5]")}, {text_fields(1, NO_NULL_MARKER, "Identifier")},
        {text_fields(6, NO_NULL_MARKER, "Molecular_consequence")},
        CASE WHEN f[7] = 'NA' THEN 'NaN'::DOUBLE ELSE {real("f[7]")} END AS Functional_score,
        {text_fields(8, NO_NULL_MARKER, "Assay__type")}, file_name AS source_file,
        regexp_extract(file_name, 'variants_(.*)\.csv$', 1) AS gene_name
    FROM {file_records("clinmave", COMMA)} WHERE file_name LIKE '%.csv' AND {IS_PRIMARY_CHROMOSOME}"""

COSMIC_NONCODING = f"""
    SELECT {span_key("f[3]", "f[4]", "f[5]", "f[6]", "f[7]")},
        {text_fields(1, NO_NULL_MARKER, "GENOMIC_MUTATION_ID", "SAMPLE_NAME")},
        {text_fields(4, NO_NULL_MARKER, "GENOME_START", "GENOME_STOP", "GENOMIC_WT_ALLELE")},
        {text_fields(7, NO_NULL_MARKER, "GENOMIC_MUT_ALLELE", "ZYGOSITY")}
    FROM {line_records("cosmic_noncoding")}"""

AUTOPVS1 = f"""
    SELECT {chromosome("id[1]")} AS chromosome, {integer("id[2]")} AS start,
        id[3] AS reference, id[4] AS alternate,
        {text_fields(1, DOT, "vcf_id", "symbol", "Feature", "consequence", "strength")}
    FROM (SELECT f, string_split({text("f[1]", DOT)}, '-') AS id FROM {line_records("autopvs1")})"""

ALPHAMISSENSE_HG38 = (
    f"SELECT * EXCLUDE (file_set) FROM {MISSENSE_ROWS} WHERE file_set = 'hg38'"
)

ALPHAMISSENSE_ISOFORMS = f"""
    SELECT * EXCLUDE (file_set, uniprot_id) FROM {MISSENSE_ROWS} WHERE file_set = 'isoforms'"""

PRIMATEAI_3D = f"""
    SELECT {variant_key(*_FIRST_FOUR_FIELDS, DOT)}, {text_fields(5, DOT, "ensembl_transcript_ID")},
        {real("f[6]")} AS score_PAI3D, {real("f[7]")} AS percentile_PAI3D
    FROM {line_records("primateai_3d", COMMA)}"""

PROMOTERAI = f"""
    SELECT {variant_key(*_FIRST_FOUR_FIELDS, DOT)}, {text_fields(5, DOT, "gene")},
        {integer("f[6]", "INT")} AS strand, {integer("f[7]")} AS tss_pos,
        {real("f[8]", "FLOAT")} AS promoterAI
    FROM {line_records("promoterai")}"""

ENCODE_HMM = rf"""
    SELECT file_name[:-5] AS table_name, bin, {chromosome("chrom", DOT)} AS chromosome,
        try(chrom_start + 1) AS start, chrom_end AS "end", {text("state_name", DOT)} AS name,
        score, {text("strand", DOT)} AS strand, try(thick_start + 1) AS thickStart,
        thick_end AS thickEnd, {text("item_rgb", DOT)} AS itemRgb
    FROM chromatin_segments
    WHERE regexp_full_match(file_name,
        'wgEncodeBroadHmm(Gm12878|Hepg2|Hsmm|K562|Nhlf|H1hesc|Hmec|Huvec|Nhek)HMM\.bed')"""

ENCODE_DNASE = f"""
    SELECT bin, {chromosome("chrom")} AS chromosome, try(chrom_start + 1) AS start,
        chrom_end AS "end", {text("cluster_name")} AS name, score, source_count AS sourceCount,
        {text("source_ids")} AS sourceIds, {text("source_scores")} AS sourceScores
    FROM dnase_clusters"""

PANELAPP_FOLDER = f"""
    SELECT {text_fields(1, NO_NULL_MARKER, "Gene_Symbol", "Sources_semicolon_separated", "Phenotypes")},
        {text_fields(4, NO_NULL_MARKER, "Mode_of_inheritance_")}, {integer("f[5]", "INT")} AS Rating,
        {text_fields(6, NO_NULL_MARKER, "Position_Chromosome")},
        {text_fields(7, NO_NULL_MARKER, "Position_GRCh38_Start", "Position_GRCh38_End")},
        file_name
    FROM (
        SELECT file_name, list_transform(f, lambda t: trim(t, ' ')) AS f
        FROM {line_records("panelapp_folder", quoting=False)})"""

DBNSFP_GENE = f"""
    SELECT {text_fields(1, DOT, "Gene_name")}, {chromosome("f[2]", DOT)} AS chromosome,
        {text_fields(3, DOT, "Gene_old_names")}, {real("f[4]")} AS P_HI,
        {text_fields(5, DOT, "Function_description", "Expression_tissue")}
    FROM {line_records("dbnsfp_gene")}"""

COSMIC_GENE_CENSUS = f"""
    SELECT {text_fields(1, NO_NULL_MARKER, "Gene_Symbol", "Name")},
        coalesce({integer("f[3]")}, CASE f[1]
            WHEN 'HMGN2P46' THEN 283651 WHEN 'MALAT1' THEN 378938 WHEN 'MDS2' THEN 259283
        END) AS Entrez_GeneId,
        {integer("f[4]", "INT")} AS Tier,
        {text_fields(5, NO_NULL_MARKER, "Tumour_Types_Somatic_", "Role_in_Cancer")}
    FROM {line_records("cosmic_gene_census", COMMA)}"""

GENE_INFO = f"""
    SELECT gene_id AS GeneID, taxon AS tax_id, {_passthrough_columns(DASH, "Symbol")},
        {chromosome("chrom", DASH)} AS chromosome,
        {_passthrough_columns(DASH, "map_location", "description", "type_of_gene")},
        string_split({text("synonyms", DASH)}, '|') AS alias
    FROM gene_records WHERE taxon = 9606"""

GENE2REFSEQ = f"""
    SELECT gene_id AS GeneID, taxon AS tax_id, {text("refseq_status", DASH)} AS status,
        {text("rna_accession", DASH)} AS RNA_nucleotide_accession_version,
        {text("protein_accession", DASH)} AS protein_accession_version,
        {text("genomic_accession", DASH)} AS genomic_nucleotide_accession_version,
        {_passthrough_columns(NO_NULL_MARKER, "orientation")}, {_passthrough_columns(DASH, "assembly", "Symbol")},
        {integer("start_pos")} AS start, {integer("end_pos")} AS "end"
    FROM refseq_mappings"""

HGNC = f"""
    SELECT {text_fields(1, DOT, "hgnc_id", "symbol", "name", "prev_symbol")},
        {parse_date("f[5]")} AS date_modified, {integer("f[6]")} AS entrez_id
    FROM {line_records("hgnc")}"""

MIDB = f"""
    SELECT {text_fields(1, DOT, "gene", "disease", "inheritance")},
        {integer("f[4]", "INT")} AS evidence_count
    FROM {line_records("midb", COMMA)}"""

MORBID_GENES = f"""
    SELECT {text_fields(1, NO_NULL_MARKER, "Gene_Symbol")}, {real("f[2]")} AS Morbid_Score,
        {integer("f[3]", "INT")} AS Pathogenic_count_all,
        {text_fields(4, NO_NULL_MARKER, "Sources__curated", "Panel_core")}
    FROM {line_records("morbid_genes", COMMA)}"""

RVIS = f"""
    SELECT {text_fields(1, "'NA'", "GENE")}, {real("f[2]")} AS RVIS,
        {real("f[3]")} AS RVIS_percentile, {real("f[4]")} AS OE_ratio
    FROM {line_records("rvis")}"""

GENCC = f"""
    SELECT {text_fields(1, NO_NULL_MARKER, "uuid", "gene_symbol", "disease_title")},
        {text_fields(4, NO_NULL_MARKER, "classification_title", "submitter_title")},
        {parse_date("f[6]")} AS submitted_as_date, {text_fields(7, NO_NULL_MARKER, "notes")}
    FROM (
        SELECT list_transform(f, lambda t: replace(t, chr(10), ' ')) AS f
        FROM {file_records("gencc", "chr(9)")})"""

_SCORES_BY_LETTER = ", ".join(
    real(f"f[list_position(h, '{letter}')]") + f" AS {letter}"
    for letter in "ACDEFGHIKLMNPQRSTVWYU"
)

ESM_SCORES = rf"""
    SELECT regexp_replace(file_name, '_LLR\.csv$', '') AS uniprot_id,
        {text("f[list_position(h, 'residue')]", DOT)} AS residue, {_SCORES_BY_LETTER}
    FROM {file_records("esm_scores", COMMA)}"""

_MISSENSE_FILES = line_records("alphamissense_scores", comments=True)
_SUBSTITUTION = f"""
    {text_fields(2, NO_NULL_MARKER, "protein_variant")}, NULL::DOUBLE AS mean_am_pathogenicity,
    {real("f[3]")} AS am_pathogenicity, {text_fields(4, NO_NULL_MARKER, "am_class")}"""

ALPHAMISSENSE_SCORES = f"""
    WITH records AS (SELECT file_name[:-8] AS table_name, f FROM {_MISSENSE_FILES})
    SELECT table_name, NULL AS transcript_id, {text_fields(1, NO_NULL_MARKER, "uniprot_id")},
        {_SUBSTITUTION}
    FROM records WHERE table_name = 'AlphaMissense_aa_substitutions'
    UNION ALL BY NAME
    SELECT table_name, {text_fields(1, NO_NULL_MARKER, "transcript_id")}, {_SUBSTITUTION}
    FROM records WHERE table_name = 'AlphaMissense_isoforms_aa_substitutions'
    UNION ALL BY NAME
    SELECT table_name, {text_fields(1, NO_NULL_MARKER, "transcript_id")},
        {real("f[2]")} AS mean_am_pathogenicity
    FROM records WHERE table_name = 'AlphaMissense_gene_hg38'"""

OLIDA = f"""
    WITH records AS (
        SELECT lower(file_name[:-5]) AS kind,
            list_transform(f, lambda t: {text("t", "'N.A.'")}) AS f
        FROM {line_records("olida")})
    SELECT 'OLIDA_' || kind AS table_name, f[1] AS Entry_Id,
        CASE kind WHEN 'combination' THEN f[2] END AS Associated_Variants,
        CASE kind WHEN 'combination' THEN f[3] WHEN 'disease' THEN f[2] END AS Disease_Name,
        CASE kind WHEN 'combination' THEN {integer("f[4]", "INT")}
            WHEN 'genecombination' THEN {integer("f[3]", "INT")} END AS Final_Score,
        CASE kind WHEN 'genecombination' THEN f[2] END AS Genes,
        CASE kind WHEN 'reference' THEN f[2] END AS Title__Year,
        CASE WHEN kind IN ('gene', 'cnv', 'smallvariant') THEN f[2] END AS Gene_Name,
        CASE WHEN kind IN ('gene', 'cnv', 'smallvariant') THEN {chromosome("f[3]")} END
            AS chromosome,
        CASE WHEN kind IN ('cnv', 'smallvariant') THEN {integer("f[4]")} END AS start,
        CASE WHEN kind IN ('cnv', 'smallvariant') THEN f[4] END AS start_raw,
        CASE kind WHEN 'smallvariant' THEN f[5] END AS reference,
        CASE kind WHEN 'smallvariant' THEN f[6] END AS alternate
    FROM records"""

_FOLDER_SEPARATOR = """CASE lower(split_part(file_path, '/', 2))
    WHEN 'comma' THEN ',' WHEN 'tab' THEN chr(9) WHEN 'semicolon' THEN ';' WHEN 'pipe' THEN '|'
    ELSE split_part(file_path, '/', 2) END"""

GENERIC_TABLE = f"""
    SELECT split_part(file_path, '/', 2) AS separator,
        {text_fields(1, NO_NULL_MARKER, "sample_id", "gene")},
        {integer("f[3]", "INT")} AS read_depth, {real("f[4]")} AS allele_fraction,
        try_cast(f[5] AS BOOLEAN) AS passed, {parse_date("f[6]")} AS collected,
        {text_fields(7, NO_NULL_MARKER, "note")}
    FROM {file_records("generic", _FOLDER_SEPARATOR)}"""
