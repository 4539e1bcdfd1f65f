"""DuckDB reference query for ``reference_allele_check``, evaluated base by base."""

from locuslake.sources.landing_sql import (
    HAS_COMPLETE_KEY,
    VARIANT_KEY_SQL,
    SOURCE_KEYS,
    chromosome,
)

REFERENCE_ALLELE_CHECK = f"""
    WITH letters AS (
        SELECT {chromosome("chrom")} AS chromosome, seq_start + unnest(range(len(bases))) AS place,
            upper(unnest(string_split(bases, ''))) AS letter
        FROM reference_sequence),
    known AS (
        SELECT chromosome, place, min(letter) AS base FROM letters GROUP BY chromosome, place
        HAVING base = max(letter) AND base IN ('A', 'C', 'G', 'T')),
    checked AS (
        SELECT source, {VARIANT_KEY_SQL}, count(*) AS row_count FROM {SOURCE_KEYS}
        WHERE {HAS_COMPLETE_KEY} AND regexp_full_match(reference, '[ACGTacgt]+') GROUP BY ALL),
    compared AS (
        SELECT source, {VARIANT_KEY_SQL}, row_count,
            CASE WHEN count(base) = count(*) THEN string_agg(base, '' ORDER BY place) END AS found
        FROM (SELECT *, start + unnest(range(len(reference))) AS place FROM checked)
            LEFT JOIN known USING (chromosome, place)
        GROUP BY source, {VARIANT_KEY_SQL}, row_count)
    SELECT source, {VARIANT_KEY_SQL}, found AS genome_allele,
        CASE WHEN found IS NULL THEN 'no_sequence' WHEN found = upper(alternate) THEN 'swapped'
            ELSE 'mismatch' END AS problem,
        row_count
    FROM compared WHERE found IS DISTINCT FROM upper(reference)"""
