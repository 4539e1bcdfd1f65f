"""DuckDB SQL equivalents of the annotation jobs."""

from locuslake.operators.consensus_sql import VERDICTS
from locuslake.sources.landing_sql import (
    HAS_CANONICAL_TRANSCRIPT,
    CLINICAL_RECORDS,
    HAS_COMPLETE_KEY,
    DASH,
    FREQUENCIES,
    GNOMAD_AF,
    VARIANT_KEY_SQL,
    MISSENSE_ROWS,
    IS_LATEST_RELEASE,
    PREDICTOR_ROWS,
    IS_PRIMARY_CHROMOSOME,
    PROTEIN_SUBSTITUTIONS,
    text,
)

ANNOTATE_VARIANTS = f"""
    WITH scores AS (
        SELECT {VARIANT_KEY_SQL}, max(cadd_phred) AS cadd_phred, max(revel_score) AS revel_score
        FROM {PREDICTOR_ROWS} GROUP BY ALL),
    missense AS (
        SELECT {VARIANT_KEY_SQL}, max(am_pathogenicity) AS am_pathogenicity
        FROM {MISSENSE_ROWS} WHERE file_set = 'hg38' GROUP BY ALL),
    clinical AS (
        SELECT {VARIANT_KEY_SQL}, min(variation_id) AS variation_id, string_agg(clnsig, '|') AS tokens
        FROM {CLINICAL_RECORDS} WHERE {IS_LATEST_RELEASE} GROUP BY ALL)
    SELECT {VARIANT_KEY_SQL}, cadd_phred, revel_score, gnomad_af, am_pathogenicity, variation_id,
        list_sort(list_distinct(
            list_filter(string_split(coalesce(tokens, ''), '|'), lambda t: t <> ''))) AS clin_sig
    FROM scores FULL JOIN {GNOMAD_AF} USING ({VARIANT_KEY_SQL})
        FULL JOIN missense USING ({VARIANT_KEY_SQL}) FULL JOIN clinical USING ({VARIANT_KEY_SQL})
    WHERE {HAS_COMPLETE_KEY} AND {IS_PRIMARY_CHROMOSOME}"""

HARMONIZE_INDELS = f"""
    WITH indels AS (
        SELECT DISTINCT {VARIANT_KEY_SQL}, least(len(reference), len(alternate)) AS shorter
        FROM {CLINICAL_RECORDS}
        WHERE {HAS_COMPLETE_KEY} AND len(reference) <> len(alternate)
            AND regexp_full_match(reference || alternate, '[ACGT]+')),
    prefixed AS (
        SELECT *, list_max(list_filter(range(shorter + 1),
            lambda n: left(reference, n) = left(alternate, n))) AS p
        FROM indels),
    suffixed AS (
        SELECT *, list_max(list_filter(range(shorter - p + 1),
            lambda n: right(reference, n) = right(alternate, n))) AS s
        FROM prefixed),
    remainders AS (
        SELECT *, substr(reference, p + 1, len(reference) - p - s) AS r,
            substr(alternate, p + 1, len(alternate) - p - s) AS a
        FROM suffixed),
    dashed AS (
        SELECT {VARIANT_KEY_SQL}, CASE WHEN r = '' THEN start + p - 1 ELSE start + p END AS dashed_start,
            CASE WHEN r = '' THEN start + p - 1 ELSE start + p + len(r) - 1 END AS dashed_end,
            coalesce(nullif(r, ''), '-') AS dashed_reference,
            coalesce(nullif(a, ''), '-') AS dashed_alternate
        FROM remainders)
    SELECT d.*, g.gnomad_af
    FROM dashed d LEFT JOIN {GNOMAD_AF} g
        ON g.chromosome = d.chromosome AND g.start = dashed_start
        AND g.reference = dashed_reference AND g.alternate = dashed_alternate"""

POOLED_FREQUENCIES = f"""
    WITH used AS (
        SELECT * FROM {FREQUENCIES} WHERE {HAS_COMPLETE_KEY} AND an > 0 AND ac >= 0 AND ac <= an
        QUALIFY row_number() OVER (PARTITION BY {VARIANT_KEY_SQL}, cohort ORDER BY an DESC, ac DESC) = 1)
    SELECT {VARIANT_KEY_SQL}, count(*)::INT AS cohort_count, sum(used.ac)::BIGINT AS ac,
        sum(used.an)::BIGINT AS an, sum(used.ac) / sum(used.an) AS af,
        first(cohort ORDER BY used.ac / used.an DESC, cohort) AS top_cohort
    FROM used GROUP BY {VARIANT_KEY_SQL}"""

RARE_DAMAGING_VARIANTS = f"""
    WITH genes AS (
        SELECT {text("gene_symbol", DASH)} AS genename,
            count(DISTINCT {text("disease_id", DASH)}) AS disease_count
        FROM gene_phenotypes GROUP BY ALL),
    frequencies AS (SELECT {VARIANT_KEY_SQL}, max(af) AS max_af FROM {FREQUENCIES} GROUP BY ALL)
    SELECT DISTINCT {VARIANT_KEY_SQL}, genename, damage_count, verdict_count, max_af, disease_count
    FROM {VERDICTS} JOIN genes USING (genename) LEFT JOIN frequencies USING ({VARIANT_KEY_SQL})
    WHERE {HAS_CANONICAL_TRANSCRIPT} AND {HAS_COMPLETE_KEY} AND {IS_PRIMARY_CHROMOSOME} AND verdict_count > 0
        AND 2 * damage_count >= verdict_count AND coalesce(max_af < 1e-4, true)"""

PROTEIN_SCORE_JOIN = f"""
    WITH scores AS (
        SELECT uniprot_id, replace(residue, ' ', '') || new_amino_acid AS protein_variant,
            min(score) AS esm_score
        FROM {PROTEIN_SUBSTITUTIONS} GROUP BY ALL)
    SELECT {VARIANT_KEY_SQL}, uniprot_id, protein_variant, am_pathogenicity, esm_score
    FROM {MISSENSE_ROWS} JOIN scores USING (uniprot_id, protein_variant) WHERE file_set = 'hg38'"""
