"""DuckDB reference queries for the streaming jobs' expected output once all input is processed."""

from locuslake.operators.consensus_sql import DAMAGE_PRED_COUNT, VERDICTS
from locuslake.sources.landing_sql import (
    HAS_CANONICAL_TRANSCRIPT,
    CLINICAL_RECORDS,
    GNOMAD_AF,
    VARIANT_KEY_SQL,
    PROTEIN_SUBSTITUTIONS,
)

DAMAGE_CONSENSUS = f"SELECT {VARIANT_KEY_SQL}, genename, {DAMAGE_PRED_COUNT} FROM {VERDICTS} WHERE {HAS_CANONICAL_TRANSCRIPT}"

SUBSTITUTION_SCORES = f"SELECT * FROM {PROTEIN_SUBSTITUTIONS}"

ANNOTATED_RECORDS = f"""
    SELECT DISTINCT record_id, variation_id, release_date, {VARIANT_KEY_SQL}, clnsig, gnomad_af
    FROM {CLINICAL_RECORDS} LEFT JOIN {GNOMAD_AF} USING ({VARIANT_KEY_SQL})"""

RECLASSIFIED_VARIATIONS = f"""
    SELECT variation_id,
        first(main ORDER BY release_date, received_at, record_id) AS first_sig,
        min(release_date) AS first_release,
        last(main ORDER BY release_date, received_at, record_id) AS current_sig,
        max(release_date) AS current_release
    FROM (SELECT *, split_part(clnsig, '|', 1) AS main FROM {CLINICAL_RECORDS})
    WHERE clnsig IS NOT NULL GROUP BY variation_id HAVING first_sig <> current_sig"""
