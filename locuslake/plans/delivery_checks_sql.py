"""DuckDB SQL equivalents of the data quality checks on delivered files."""

from locuslake.sources.landing_sql import (
    DOT,
    NO_NULL_MARKER,
    fields,
    integer,
    real,
    text,
)

HEADER_DRIFT = """
    WITH counted AS (
        SELECT rtrim(split_part(decode(file_bytes), chr(10), 1), chr(13)) AS header,
            count(*) AS file_count
        FROM release_files WHERE dataset = 'esm_scores' GROUP BY ALL),
    compared AS (
        SELECT *, first(header) OVER (ORDER BY file_count DESC, header) AS usual,
            string_split(header, ',') AS own, string_split(usual, ',') AS common
        FROM counted)
    SELECT header, file_count,
        list_sort(list_distinct(list_filter(common, lambda n: n NOT IN own))) AS missing_columns,
        list_sort(list_distinct(list_filter(own, lambda n: n NOT IN common))) AS extra_columns,
        CASE WHEN header = usual THEN 'usual'
            WHEN len(missing_columns) + len(extra_columns) = 0 THEN 'reordered'
            ELSE 'different' END AS status
    FROM compared"""

INFER_COLUMN_TYPES = rf"""
    WITH markers(dataset, marker) AS (VALUES
        ('intervar', ''), ('annovar_genome', '.'), ('cosmic_noncoding', ''), ('promoterai', '.'),
        ('rvis', 'NA')),
    lines AS (
        SELECT dataset, marker, line_no > 1 AS is_record, {fields("line_text", "chr(9)")} AS f,
            string_split(first(line_text) OVER (PARTITION BY file_path ORDER BY line_no), chr(9))
                AS h
        FROM release_lines JOIN markers USING (dataset) WHERE regexp_matches(line_text, '\S')),
    cells AS (
        SELECT dataset, column_name, CASE
            WHEN NOT is_record THEN 'header'
            WHEN coalesce(cell, '') IN ('', marker) THEN 'missing'
            WHEN regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN {real("cell")} IS NOT NULL THEN 'real' ELSE 'text' END AS kind
        FROM (SELECT *, unnest(h) AS column_name, unnest(f) AS cell FROM lines)
        WHERE column_name IS NOT NULL)
    SELECT dataset, column_name,
        CASE WHEN bool_or(kind = 'text') THEN 'string' WHEN bool_or(kind = 'real') THEN 'double'
            WHEN bool_or(kind = 'integer') THEN 'bigint' ELSE 'string' END AS inferred_type,
        count(*) FILTER (kind = 'missing') AS missing_count,
        count(*) FILTER (kind = 'integer') AS integer_count,
        count(*) FILTER (kind = 'real') AS real_count,
        count(*) FILTER (kind = 'text') AS text_count
    FROM cells GROUP BY dataset, column_name"""


def _rejected_values_sql(
    dataset: str,
    source_sql: str,
    null_marker: str,
    integer_columns: dict,
    real_columns: dict,
) -> str:
    """Build a query for a table's unparseable values. The dicts map source headers to columns."""
    return " UNION ALL ".join(
        f"""SELECT '{dataset}' AS dataset, '{header}' AS column_name, '{data_type}' AS wanted_type,
            {column} AS value, count(*) AS row_count
        FROM ({source_sql}) WHERE {text(column, null_marker)} IS NOT NULL AND {parse(column)} IS NULL
        GROUP BY {column}"""
        for data_type, parse, columns in (
            ("bigint", integer, integer_columns),
            ("double", real, real_columns),
        )
        for header, column in columns.items()
    )


LARGEST_TABLES_REJECTED_VALUES = " UNION ALL ".join(
    [
        _rejected_values_sql(
            "dbnsfp_variant",
            "FROM dbnsfp_variants",
            DOT,
            {"pos(1-based)": "pos", "hg19_pos(1-based)": "hg19_pos"},
            {
                "REVEL_score": "revel_score",
                "CADD_phred": "cadd_phred",
                "GERP++_RS": "gerp_rs",
                "phyloP score ": "phylop_score",
                "fathmm-XF_coding_score": "fathmm_xf_coding_score",
                "gnomAD4.1_joint_AF": "joint_af",
            },
        ),
        _rejected_values_sql(
            "gnomad",
            "FROM allele_frequencies WHERE cohort = 'gnomad'",
            DOT,
            {"Start": "start_pos", "End": "end_pos", "ac": "ac", "an": "an"},
            {name: name for name in ("af", "af_afr", "af_eas", "af_nfe")},
        ),
        _rejected_values_sql(
            "clinvar", "FROM clinvar_records", NO_NULL_MARKER, {"start": "pos"}, {}
        ),
        _rejected_values_sql(
            "alphamissense_hg38",
            "FROM missense_scores WHERE file_set = 'hg38' AND coalesce(chrom, '') NOT LIKE '#%'",
            NO_NULL_MARKER,
            {"start": "pos"},
            {"am_pathogenicity": "am_pathogenicity"},
        ),
    ]
)
