"""DuckDB reference queries for the variant key checks."""

from locuslake.sources.landing_sql import (
    HAS_COMPLETE_KEY,
    DOT,
    VARIANT_KEY_SQL,
    IS_PRIMARY_CHROMOSOME,
    SOURCE_KEYS,
    variant_key,
)

KEY_CONTRACT_AUDIT = f"""
    SELECT source, CASE
        WHEN chromosome IS NULL OR NOT {IS_PRIMARY_CHROMOSOME} THEN 'bad_chromosome'
        WHEN start IS NULL OR start < 1 THEN 'bad_start'
        WHEN "end" IS NULL OR "end" < start THEN 'bad_end'
        WHEN NOT regexp_full_match(coalesce(reference, ''), '-|[ACGT]+')
            OR NOT regexp_full_match(coalesce(alternate, ''), '-|[ACGT]+') THEN 'bad_allele'
        WHEN reference = alternate THEN 'no_change'
        ELSE 'ok' END AS status,
        count(*) AS row_count
    FROM {SOURCE_KEYS} GROUP BY ALL"""

DUPLICATE_VARIANT_KEYS = f"""
    WITH versions AS (
        SELECT {variant_key("chrom", "pos", "ref_allele", "alt_allele", DOT)},
            * EXCLUDE (chrom, pos, ref_allele, alt_allele), count(*) AS copies
        FROM dbnsfp_variants GROUP BY ALL)
    SELECT {VARIANT_KEY_SQL}, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
        list_sort(list_filter(list(DISTINCT genename), lambda g: g NOT IN ('', '.'))) AS genes
    FROM versions WHERE {HAS_COMPLETE_KEY} GROUP BY {VARIANT_KEY_SQL} HAVING row_count > 1"""

REFERENCE_BASE_CONFLICTS = f"""
    WITH counted AS (
        SELECT chromosome, start, source, upper(reference) AS base,
            count(*) OVER (PARTITION BY chromosome, start, upper(reference)) AS support
        FROM {SOURCE_KEYS}
        WHERE {IS_PRIMARY_CHROMOSOME} AND start >= 1 AND regexp_full_match(reference, '[ACGTacgt]'))
    SELECT chromosome, start, list_sort(list(DISTINCT base)) AS bases,
        list_sort(list(DISTINCT source)) AS sources, count(*) AS row_count,
        first(base ORDER BY support DESC, base) AS majority_base
    FROM counted GROUP BY chromosome, start HAVING count(DISTINCT base) > 1"""

PROVIDER_OVERLAP = f"""
    SELECT array_to_string(held_by, '+') AS sources, len(held_by)::INT AS source_count,
        count(*) AS variant_count
    FROM (
        SELECT list_sort(list(DISTINCT source)) AS held_by
        FROM {SOURCE_KEYS} WHERE {HAS_COMPLETE_KEY} GROUP BY {VARIANT_KEY_SQL})
    GROUP BY ALL"""

EXACT_DISTINCT_VARIANTS = f"""
    SELECT coalesce(source, 'all') AS source, coalesce(chromosome, 'all') AS chromosome,
        row_count, distinct_variants
    FROM (
        SELECT source, chromosome, count(*) AS row_count,
            count(DISTINCT ({VARIANT_KEY_SQL})) AS distinct_variants
        FROM {SOURCE_KEYS} WHERE {HAS_COMPLETE_KEY} AND {IS_PRIMARY_CHROMOSOME} GROUP BY CUBE (source, chromosome))"""

TRANSITION_RATIOS = f"""
    SELECT source, count(*) FILTER (change IN ('AG', 'GA', 'CT', 'TC')) AS transitions,
        count(*) - transitions AS transversions, transitions / nullif(transversions, 0) AS ratio
    FROM (
        SELECT DISTINCT source, {VARIANT_KEY_SQL}, reference || alternate AS change FROM {SOURCE_KEYS}
        WHERE {HAS_COMPLETE_KEY} AND {IS_PRIMARY_CHROMOSOME} AND reference <> alternate)
    WHERE regexp_full_match(change, '[ACGT][ACGT]') GROUP BY source"""
