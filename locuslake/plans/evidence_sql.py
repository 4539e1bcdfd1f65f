"""DuckDB SQL equivalent of the pathogenic residue evidence job, implemented as a self-join."""

from locuslake.plans.clinical_sql import PATHOGENICITY_LABELS
from locuslake.sources.landing_sql import (
    HAS_COMPLETE_KEY,
    VARIANT_KEY_SQL,
    MISSENSE_ROWS,
)

PATHOGENIC_RESIDUE_EVIDENCE = f"""
    WITH changes AS (
        SELECT DISTINCT {VARIANT_KEY_SQL}, uniprot_id, protein_variant, protein_variant[:-2] AS residue,
            [chromosome, start::VARCHAR, reference, alternate] AS variant,
            coalesce(label = 1, false) AS known_pathogenic
        FROM {MISSENSE_ROWS} LEFT JOIN ({PATHOGENICITY_LABELS}) USING ({VARIANT_KEY_SQL})
        WHERE file_set = 'hg38' AND {HAS_COMPLETE_KEY} AND uniprot_id IS NOT NULL
            AND regexp_full_match(protein_variant, '[A-Z][0-9]+[A-Z]')),
    known AS (
        SELECT uniprot_id, residue, variant AS other, protein_variant AS made
        FROM changes WHERE known_pathogenic)
    SELECT {VARIANT_KEY_SQL}, uniprot_id, protein_variant,
        CASE WHEN bool_or(made = protein_variant) THEN 'same_change' ELSE 'same_residue' END
            AS evidence,
        count(DISTINCT other) FILTER (made = protein_variant) AS same_change_count,
        count(DISTINCT other) FILTER (made <> protein_variant) AS other_change_count,
        list_sort(list(DISTINCT made)) AS pathogenic_changes, known_pathogenic
    FROM changes JOIN known USING (uniprot_id, residue) WHERE other <> variant
    GROUP BY {VARIANT_KEY_SQL}, uniprot_id, protein_variant, known_pathogenic"""
