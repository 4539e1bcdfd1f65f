"""DuckDB reference queries for the post-load checks on stored tables."""

from locuslake.sources.landing_sql import (
    DOT,
    FREQUENCIES,
    HUMAN_GENES,
    MISSENSE_ROWS,
    PREDICTOR_ROWS,
    SPAN_KEY_SQL,
    chromosome,
    line_records,
)

COUNT_BY_CHROMOSOME = f"""
    WITH stored AS (
        SELECT 'dbnsfp_variant' AS table_name, chromosome, 1 AS n FROM {PREDICTOR_ROWS}
        UNION ALL SELECT 'gnomad', chromosome, 1 FROM {FREQUENCIES} WHERE cohort = 'gnomad'
        UNION ALL SELECT 'alphamissense_hg38', chromosome, 1
            FROM {MISSENSE_ROWS} WHERE file_set = 'hg38'
        UNION ALL SELECT name, unnest(range(1, 23)::VARCHAR[] || ['X', 'Y']), 0
            FROM unnest(['dbnsfp_variant', 'gnomad', 'alphamissense_hg38']) AS tables(name))
    SELECT table_name, chromosome, sum(n)::BIGINT AS row_count,
        (sum(sum(n)) OVER (PARTITION BY table_name))::BIGINT AS table_rows
    FROM stored GROUP BY table_name, chromosome"""

PARTITION_AUDIT = rf"""
    WITH records AS (
        SELECT dataset, regexp_extract(file_name, 'chr(.*?)\.', 1) AS filed,
            {chromosome("f[1]", DOT)} AS own
        FROM (
            SELECT 'annovar_genome' AS dataset, * FROM {line_records("annovar_genome")}
            UNION ALL SELECT 'cadd_splice', * FROM {line_records("cadd_splice", header=False)})),
    by_folder AS (
        SELECT dataset, filed AS chromosome, count(*) AS filed_n,
            count(*) FILTER (own IS DISTINCT FROM filed) AS misplaced_n
        FROM records GROUP BY ALL),
    by_content AS (
        SELECT dataset, own AS chromosome, count(*) AS own_n
        FROM records WHERE own IS NOT NULL GROUP BY ALL)
    SELECT dataset, chromosome, coalesce(filed_n, 0) AS filed_rows, coalesce(own_n, 0) AS own_rows,
        coalesce(misplaced_n, 0) AS misplaced_rows,
        CASE WHEN own_n IS NULL THEN 'layout_only' WHEN filed_n IS NULL THEN 'data_only'
            ELSE 'both' END AS status
    FROM by_folder FULL JOIN by_content USING (dataset, chromosome)"""

CHOSEN_CHROMOSOMES = f"""
    SELECT {SPAN_KEY_SQL}, af FROM {FREQUENCIES} WHERE cohort = 'gnomad' AND chromosome LIKE '2_'"""

PREVIEW_FREQUENCIES = f"""
    SELECT (row_number() OVER (ORDER BY {SPAN_KEY_SQL}, af))::INT AS row_no, {SPAN_KEY_SQL}, af
    FROM {FREQUENCIES} WHERE cohort = 'gnomad' QUALIFY row_no <= 5"""

GENES_WITH_ALIASES = (
    f"SELECT gene_id, symbol, alias FROM {HUMAN_GENES} WHERE alias IS NOT NULL"
)
