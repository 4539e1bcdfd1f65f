"""DuckDB reference queries for the gene-level jobs."""

from string import ascii_lowercase, ascii_uppercase

from locuslake.plans import releases_sql
from locuslake.sources.landing_sql import (
    DASH,
    HUMAN_GENES,
    PREDICTOR_ROWS,
    integer,
    text,
)


def _normalize_name_sql(name: str) -> str:
    return text(
        f"translate(trim({name}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')", DASH
    )


_GENE_NAMES = f"""(
    SELECT gene_id, kind, {_normalize_name_sql("written")} AS name
    FROM (
        SELECT gene_id, 'symbol' AS kind, symbol AS written FROM {HUMAN_GENES}
        UNION ALL SELECT gene_id, 'alias', unnest(alias) FROM {HUMAN_GENES}))"""

RESOLVE_GENE_SYMBOLS = f"""
    WITH used AS (
        SELECT genename, count(*) AS row_count
        FROM {PREDICTOR_ROWS} WHERE genename IS NOT NULL GROUP BY ALL),
    matches AS (
        SELECT * FROM used LEFT JOIN {_GENE_NAMES} ON name = {_normalize_name_sql("genename")}
        QUALIFY rank() OVER (PARTITION BY genename ORDER BY kind DESC) = 1)
    SELECT genename, row_count, coalesce(kind, 'none') AS matched_by,
        count(DISTINCT matches.gene_id) AS candidate_count,
        CASE WHEN candidate_count = 1 THEN min(matches.gene_id) END AS gene_id
    FROM matches GROUP BY genename, row_count, kind"""

GENE_ANNOTATION_TABLE = f"""
    WITH transcripts AS (
        SELECT gene_id, min({integer("start_pos")}) AS start, max({integer("end_pos")}) AS "end",
            count(DISTINCT {text("rna_accession", DASH)}) AS accessions
        FROM refseq_mappings WHERE assembly = 'Primary Assembly' GROUP BY gene_id),
    phenotypes AS (
        SELECT gene_id, count(DISTINCT {text("term_id", DASH)}) AS terms,
            count(DISTINCT {text("disease_id", DASH)}) AS diseases
        FROM gene_phenotypes GROUP BY gene_id),
    intolerance AS (
        SELECT GENE AS symbol, min(RVIS) AS rvis FROM ({releases_sql.RVIS}) GROUP BY GENE)
    SELECT gene_id, symbol, chromosome, start, "end", coalesce(accessions, 0) AS transcript_count,
        coalesce(terms, 0) AS term_count, coalesce(diseases, 0) AS disease_count, rvis
    FROM {HUMAN_GENES} LEFT JOIN transcripts USING (gene_id) LEFT JOIN phenotypes USING (gene_id)
        LEFT JOIN intolerance USING (symbol)"""

GENE_ALIAS_GROUPS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.gene_id AS a, b.gene_id AS b
        FROM {_GENE_NAMES} a JOIN {_GENE_NAMES} b USING (name)),
    reached(gene_id, other) AS (
        SELECT gene_id, gene_id FROM {HUMAN_GENES}
        UNION SELECT gene_id, b FROM reached JOIN links ON other = a)
    SELECT gene_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY gene_id"""

_SUPPORTING_VALIDITY = "['Definitive', 'Strong', 'Moderate', 'Supportive', 'Limited']"

GENE_DISEASE_EVIDENCE = f"""
    WITH records AS (
        SELECT 1 AS provider, gene_symbol AS written, classification_title
            FROM ({releases_sql.GENCC})
        UNION ALL BY NAME SELECT 2 AS provider, gene AS written, disease FROM ({releases_sql.MIDB})
        UNION ALL BY NAME SELECT 3 AS provider, Gene_Symbol AS written, Morbid_Score AS score
            FROM ({releases_sql.MORBID_GENES})
        UNION ALL BY NAME SELECT 4 AS provider, Gene_Symbol AS written, file_name
            FROM ({releases_sql.PANELAPP_FOLDER})
        UNION ALL BY NAME SELECT 5 AS provider, Gene_Symbol AS written, Tier
            FROM ({releases_sql.COSMIC_GENE_CENSUS}))
    SELECT {_normalize_name_sql("written")} AS symbol, count(DISTINCT provider) AS provider_count,
        arg_min(classification_title, list_position({_SUPPORTING_VALIDITY}, classification_title))
            AS validity,
        CASE WHEN bool_or(provider = 1) THEN list_sort(list_filter(
            list(DISTINCT classification_title), lambda title: title NOT IN {_SUPPORTING_VALIDITY})
        ) END AS other_verdicts,
        CASE WHEN bool_or(provider = 2) THEN count(DISTINCT disease) END AS inherited_diseases,
        max(score) AS morbid_score, nullif(count(DISTINCT file_name), 0) AS panel_count,
        min(Tier) AS cancer_tier
    FROM records WHERE symbol IS NOT NULL GROUP BY symbol"""
