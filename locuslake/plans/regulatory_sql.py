"""DuckDB SQL reference queries for the regulatory analyses."""

from locuslake.plans.releases_sql import COSMIC_NONCODING, REMM
from locuslake.sources.landing_sql import (
    CHROMATIN_SEGMENTS,
    HAS_COMPLETE_KEY,
    DASH,
    FREQUENCIES,
    OPEN_CHROMATIN,
    SPAN_KEY_SQL,
    chromosome,
    integer,
)

_VARIANTS = f"""(
    SELECT DISTINCT {SPAN_KEY_SQL} FROM {FREQUENCIES} WHERE {HAS_COMPLETE_KEY} AND start >= 1 AND start <= "end")"""
_VARIANT_SPAN = 'v.chromosome, v.start, v."end", v.reference, v.alternate'


def _label_regions_sql(intervals: str, group_cols: str) -> str:
    """Build SQL that labels each distinct interval with its contiguous region number (``run``)."""
    window_prefix = f'PARTITION BY {group_cols} ORDER BY start, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND'
    return f"""(
        SELECT *, count(*) FILTER (start > reach + 1) OVER (PARTITION BY {group_cols} ORDER BY start)
            AS run
        FROM (
            SELECT *, max("end") OVER ({window_prefix} 1 PRECEDING) AS reach
            FROM (SELECT DISTINCT * FROM {intervals})))"""


def _merge_intervals_sql(intervals: str, group_cols: str) -> str:
    return f"""(
        SELECT {group_cols}, min(start) AS low, max("end") AS high
        FROM {_label_regions_sql(intervals, group_cols)} GROUP BY {group_cols}, run)"""


VARIANT_CHROMATIN_STATES = f"""
    SELECT {_VARIANT_SPAN}, count(DISTINCT file_name)::INT AS file_count,
        (count(DISTINCT file_name) FILTER (contains(state_name, 'Enhancer')))::INT
            AS enhancer_count,
        list_sort(list_distinct(list(state_name))) AS states
    FROM {_VARIANTS} v LEFT JOIN {CHROMATIN_SEGMENTS} s
        ON v.chromosome = s.chromosome AND v.start <= s."end" AND s.start <= v."end"
    GROUP BY {_VARIANT_SPAN}"""

VARIANT_POSITION_SCORES = f"""
    WITH scores AS (
        SELECT chromosome, start, max(probability) AS probability
        FROM ({REMM}) WHERE probability IS NOT NULL GROUP BY ALL)
    SELECT {_VARIANT_SPAN}, count(*) AS scored_positions, max(probability) AS max_probability,
        avg(probability) AS mean_probability
    FROM {_VARIANTS} v JOIN scores s
        ON v.chromosome = s.chromosome AND s.start BETWEEN v.start AND v."end"
    GROUP BY {_VARIANT_SPAN}"""

DNASE_STATE_OVERLAP = f"""
    WITH covered AS (
        SELECT file_name, state_name, s.high - s.low + 1 AS bases,
            sum(least(s.high, c.high) - greatest(s.low, c.low) + 1) FILTER (c.low IS NOT NULL)
                AS open
        FROM {_merge_intervals_sql(CHROMATIN_SEGMENTS, "file_name, state_name, chromosome")} s
            LEFT JOIN {_merge_intervals_sql(OPEN_CHROMATIN, "chromosome")} c
            ON s.chromosome = c.chromosome AND s.low <= c.high AND c.low <= s.high
        WHERE state_name IS NOT NULL
        GROUP BY file_name, state_name, s.chromosome, s.low, s.high)
    SELECT file_name, state_name, sum(bases)::BIGINT AS state_bases,
        coalesce(sum(open), 0)::BIGINT AS open_bases, open_bases / state_bases AS open_share
    FROM covered GROUP BY file_name, state_name"""

_ENHANCERS = f"""(
    SELECT * EXCLUDE (state_name) FROM {CHROMATIN_SEGMENTS}
    WHERE contains(state_name, 'Enhancer'))"""

MERGED_ENHANCERS = f"""
    SELECT chromosome, min(start) AS start, max("end") AS "end", count(*) AS segment_count,
        count(DISTINCT file_name)::INT AS file_count
    FROM {_label_regions_sql(_ENHANCERS, "chromosome")} GROUP BY chromosome, run"""

NEAREST_GENE = f"""
    WITH sites AS (
        SELECT gene_id, {chromosome("g.chrom", DASH)} AS chromosome, CASE orientation
            WHEN '+' THEN {integer("start_pos")} WHEN '-' THEN {integer("end_pos")} END AS tss
        FROM refseq_mappings m JOIN gene_records g USING (gene_id)
        WHERE m.taxon = 9606 AND assembly = 'Primary Assembly' AND tss IS NOT NULL)
    SELECT chromosome, start, "end", gene_id, tss,
        CASE WHEN tss < start THEN start - tss WHEN tss > "end" THEN tss - "end"
            WHEN tss IS NOT NULL THEN 0 END AS distance
    FROM (SELECT DISTINCT * FROM {OPEN_CHROMATIN}) LEFT JOIN sites USING (chromosome)
    QUALIFY row_number() OVER (
        PARTITION BY chromosome, start, "end" ORDER BY distance, gene_id, tss) = 1"""

OPEN_CHROMATIN_MUTATIONS = f"""
    SELECT r.chromosome, low AS start, high AS "end",
        count(DISTINCT GENOMIC_MUTATION_ID) AS mutation_count,
        count(DISTINCT SAMPLE_NAME) AS sample_count
    FROM {_merge_intervals_sql(OPEN_CHROMATIN, "chromosome")} r JOIN ({COSMIC_NONCODING}) m
        ON r.chromosome = m.chromosome AND low <= m."end" AND m.start <= high
    WHERE m.start >= 1 AND m.start <= m."end" GROUP BY r.chromosome, low, high"""
