"""DuckDB SQL equivalents of the clinical jobs."""

from locuslake.sources.landing_sql import (
    CLINICAL_RECORDS,
    HAS_COMPLETE_KEY,
    VARIANT_KEY_SQL,
    IS_LATEST_RELEASE,
)

PATHOGENICITY_LABELS = f"""
    SELECT {VARIANT_KEY_SQL}, min(call) AS label
    FROM (
        SELECT *, split_part(clnsig, '|', 1) AS main, CASE
            WHEN main IN ('Pathogenic', 'Likely_pathogenic', 'Pathogenic/Likely_pathogenic') THEN 1
            WHEN main IN ('Benign', 'Likely_benign', 'Benign/Likely_benign') THEN 0 END AS call
        FROM {CLINICAL_RECORDS} WHERE {IS_LATEST_RELEASE} AND {HAS_COMPLETE_KEY})
    GROUP BY {VARIANT_KEY_SQL} HAVING count(DISTINCT call) = 1"""

_LATEST_RECORDS_CTE = f"""
    releases AS (
        SELECT release_date, row_number() OVER (ORDER BY release_date) AS n
        FROM (SELECT DISTINCT release_date FROM clinvar_records)),
    standing AS (
        SELECT variation_id, n, release_date, clnsig,
            [chromosome, start::VARCHAR, reference, alternate] AS locus
        FROM {CLINICAL_RECORDS} JOIN releases USING (release_date)
        QUALIFY row_number() OVER (
            PARTITION BY variation_id, n ORDER BY received_at DESC, record_id DESC) = 1)"""

CLINVAR_RELEASE_DIFF = f"""
    WITH {_LATEST_RECORDS_CTE},
    compared AS (
        SELECT coalesce(b.n, a.n + 1) AS n,
            coalesce(b.variation_id, a.variation_id) AS variation_id,
            CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
                WHEN a.locus IS DISTINCT FROM b.locus THEN 'moved'
                WHEN a.clnsig IS DISTINCT FROM b.clnsig THEN 'reclassified' END AS change,
            a.clnsig AS old_clnsig, b.clnsig AS new_clnsig
        FROM standing a FULL JOIN standing b ON a.variation_id = b.variation_id AND a.n + 1 = b.n)
    SELECT release_date, variation_id, change, old_clnsig, new_clnsig
    FROM compared JOIN releases USING (n) WHERE n > 1 AND change IS NOT NULL"""

CLINVAR_HISTORY = f"""
    WITH {_LATEST_RECORDS_CTE},
    marked AS (
        SELECT *, lag(n) OVER life IS DISTINCT FROM n - 1
            OR lag(clnsig) OVER life IS DISTINCT FROM clnsig AS opens
        FROM standing WINDOW life AS (PARTITION BY variation_id ORDER BY n)),
    runs AS (
        SELECT variation_id, min(release_date) AS valid_from, max(n) + 1 AS n, clnsig,
            count(*)::INT AS release_count
        FROM (SELECT *, count_if(opens) OVER (PARTITION BY variation_id ORDER BY n) AS run
            FROM marked)
        GROUP BY variation_id, run, clnsig)
    SELECT variation_id, valid_from, release_date AS valid_to, clnsig, release_count
    FROM runs LEFT JOIN releases USING (n)"""

CLINVAR_UPSERT = f"""
    SELECT variation_id, record_id, release_date, {VARIANT_KEY_SQL}, string_split(clnsig, '|') AS clin_sig
    FROM {CLINICAL_RECORDS}
    QUALIFY row_number() OVER (
        PARTITION BY variation_id ORDER BY release_date DESC, received_at DESC, record_id DESC
    ) = 1"""
