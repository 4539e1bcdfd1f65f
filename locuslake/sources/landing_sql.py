"""DuckDB SQL fragments for parsing the landing tables.

The ``*_sql`` modules next to the jobs are built from these fragments. They are simple reference
implementations, not designed to scale, that the tests compare the Spark jobs against.
"""

VARIANT_KEY_SQL = "chromosome, start, reference, alternate"
SPAN_KEY_SQL = 'chromosome, start, "end", reference, alternate'
HAS_COMPLETE_KEY = (
    "chromosome IS NOT NULL AND start IS NOT NULL"
    " AND reference IS NOT NULL AND alternate IS NOT NULL"
)
IS_PRIMARY_CHROMOSOME = "regexp_full_match(chromosome, '[1-9]|1[0-9]|2[0-2]|X|Y')"
HAS_CANONICAL_TRANSCRIPT = "contains(vep_canonical, 'YES')"


def text(value: str, null_marker: str = "''") -> str:
    """Build SQL that converts empty strings and the ``null_marker`` expression to null."""
    return f"nullif(nullif({value}, ''), {null_marker})"


def integer(value: str, kind: str = "BIGINT") -> str:
    """Build SQL that parses an integer, truncating any fraction; null if invalid."""
    return rf"try_cast(regexp_extract({value}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS {kind})"


def real(value: str, kind: str = "DOUBLE") -> str:
    """Build SQL that parses a floating-point number; null if invalid or not finite."""
    number = f"try_cast(regexp_extract({value}, '^ *([-+.0-9eE]+) *$', 1) AS {kind})"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def parse_date(value: str) -> str:
    """Build SQL that parses a yyyy-mm-dd date; null if invalid."""
    return rf"try_cast(regexp_extract({value}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


def chromosome(value: str, null_marker: str = "''") -> str:
    """Build SQL that strips a chromosome's ``chr`` prefix; null if missing or empty."""
    return f"nullif(regexp_replace({text(value, null_marker)}, '^chr', ''), '')"


def variant_key(
    chrom: str, pos: str, ref: str, alt: str, null_marker: str = "''"
) -> str:
    """Build the select list for the four variant key columns."""
    return f"""{chromosome(chrom, null_marker)} AS chromosome, {integer(pos)} AS start,
        {text(ref, null_marker)} AS reference, {text(alt, null_marker)} AS alternate"""


def span_key(
    chrom: str, start: str, end: str, ref: str, alt: str, null_marker: str = "''"
) -> str:
    """Build the select list for the variant key plus its end position."""
    return f"""{chromosome(chrom, null_marker)} AS chromosome, {integer(start)} AS start,
        {integer(end)} AS "end",
        {text(ref, null_marker)} AS reference, {text(alt, null_marker)} AS alternate"""


def fields(line: str, separator: str) -> str:
    """Build SQL that splits a line into unquoted fields on a one-character ``separator`` expression."""
    pattern = f"""'[' || {separator} || ']("(?:[^"]|"")*"|[^' || {separator} || ']*)'"""
    return f"""list_transform(regexp_extract_all({separator} || {line}, {pattern}, 1),
        lambda t: CASE WHEN t LIKE '"%"' THEN replace(t[2:-2], '""', '"') ELSE t END)"""


def text_fields(start_index: int, null_marker: str, *names: str) -> str:
    """Build a select list aliasing consecutive text fields of record ``f`` from ``start_index``."""
    indexed_names = enumerate(names, start_index)
    return ", ".join(
        text(f"f[{index}]", null_marker) + f' AS "{name}"'
        for index, name in indexed_names
    )


def line_records(
    dataset: str,
    separator: str = "chr(9)",
    header: bool = True,
    comments: bool = False,
    quoting: bool = True,
) -> str:
    """Build a subquery parsing a dataset in ``release_lines`` into ``file_name`` and fields ``f``."""
    split = (
        fields("line_text", separator)
        if quoting
        else f"string_split(line_text, {separator})"
    )
    return rf"""(
        SELECT string_split(file_path, '/')[-1] AS file_name, {split} AS f
        FROM release_lines
        WHERE dataset = '{dataset}' AND regexp_matches(line_text, '\S')
            AND NOT ({comments} AND line_text LIKE '#%')
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) > {int(header)})"""


def file_records(dataset: str, separator: str) -> str:
    """Build a subquery parsing a dataset's plain files into ``file_name``, header ``h``, fields ``f``."""
    return rf"""(
        SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
            {fields("rtrim(header, chr(13))", separator)} AS h,
            {fields("rtrim(line, chr(13))", separator)} AS f
        FROM (
            SELECT file_path, lines[1] AS header, unnest(lines[2:]) AS line
            FROM (
                SELECT file_path,
                    regexp_extract_all(decode(file_bytes), '(?:[^"\n]|"[^"]*")+') AS lines
                FROM release_files WHERE dataset = '{dataset}'))
        WHERE regexp_matches(line, '\S'))"""


NO_NULL_MARKER = "''"
COMMA = "','"
DOT = "'.'"
DASH = "'-'"
COHORT_NULL_MARKER = "CASE cohort WHEN 'gnomad' THEN '.' END"

PREDICTOR_ROWS = f"""(
    SELECT {variant_key("chrom", "pos", "ref_allele", "alt_allele", DOT)},
        * REPLACE (
            {text("genename", DOT)} AS genename,
            {real("revel_score")} AS revel_score,
            {real("cadd_phred")} AS cadd_phred,
            {real("gerp_rs")} AS gerp_rs,
            {real("phylop_score")} AS phylop_score,
            {real("fathmm_xf_coding_score")} AS fathmm_xf_coding_score)
    FROM dbnsfp_variants)"""

CLINICAL_RECORDS = f"""(
    SELECT {variant_key("chrom", "pos", "ref_allele", "alt_allele")},
        * REPLACE ({text("clnsig")} AS clnsig)
    FROM clinvar_records)"""

IS_LATEST_RELEASE = "release_date = (SELECT max(release_date) FROM clinvar_records)"

FREQUENCIES = f"""(
    SELECT cohort,
        {span_key("chrom", "start_pos", "end_pos", "ref_allele", "alt_allele", COHORT_NULL_MARKER)},
        {integer("ac")} AS ac, {integer("an")} AS an, {real("af")} AS af,
        {real("af_afr")} AS af_afr, {real("af_eas")} AS af_eas, {real("af_nfe")} AS af_nfe
    FROM allele_frequencies)"""

GNOMAD_AF = f"""(
    SELECT {VARIANT_KEY_SQL}, max(af) AS gnomad_af FROM {FREQUENCIES} WHERE cohort = 'gnomad' GROUP BY ALL)"""

MISSENSE_ROWS = f"""(
    SELECT file_set, {variant_key("chrom", "pos", "ref_allele", "alt_allele")},
        {text("genome")} AS genome, {text("uniprot_id")} AS uniprot_id,
        {text("transcript_id")} AS transcript_id, {text("protein_variant")} AS protein_variant,
        {real("am_pathogenicity")} AS am_pathogenicity, {text("am_class")} AS am_class
    FROM missense_scores WHERE coalesce(chrom, '') NOT LIKE '#%')"""

SOURCE_KEYS = f"""(
    SELECT 'dbnsfp' AS source, {VARIANT_KEY_SQL}, start AS "end" FROM {PREDICTOR_ROWS}
    UNION ALL SELECT 'clinvar', {VARIANT_KEY_SQL}, start FROM {CLINICAL_RECORDS}
    UNION ALL SELECT 'missense', {VARIANT_KEY_SQL}, start FROM {MISSENSE_ROWS}
    UNION ALL SELECT cohort, {VARIANT_KEY_SQL}, "end" FROM {FREQUENCIES})"""

CHROMATIN_SEGMENTS = f"""(
    SELECT file_name, {text("state_name", DOT)} AS state_name,
        {chromosome("chrom", DOT)} AS chromosome, chrom_start + 1 AS start, chrom_end AS "end"
    FROM chromatin_segments WHERE chrom_start < chrom_end AND chromosome IS NOT NULL)"""

OPEN_CHROMATIN = f"""(
    SELECT {chromosome("chrom")} AS chromosome, chrom_start + 1 AS start, chrom_end AS "end"
    FROM dnase_clusters WHERE chrom_start < chrom_end AND chromosome IS NOT NULL)"""

HUMAN_GENES = f"""(
    SELECT gene_id, {text("symbol", DASH)} AS symbol, {chromosome("chrom", DASH)} AS chromosome,
        string_split({text("synonyms", DASH)}, '|') AS alias
    FROM gene_records WHERE taxon = 9606)"""

PROTEIN_SUBSTITUTIONS = rf"""(
    SELECT uniprot_id, residue, new_amino_acid, {real("cell")} AS score
    FROM (
        SELECT regexp_replace(file_name, '_LLR\.csv$', '') AS uniprot_id,
            {text("f[list_position(h, 'residue')]", DOT)} AS residue,
            unnest(h) AS new_amino_acid, unnest(f) AS cell
        FROM {file_records("esm_scores", "','")})
    WHERE new_amino_acid <> 'residue' AND score IS NOT NULL)"""
