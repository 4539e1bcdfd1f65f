"""DuckDB SQL reference queries for the predictor analyses."""

from itertools import combinations

from locuslake.operators.consensus_sql import PREDICTORS, VERDICTS
from locuslake.plans.clinical_sql import PATHOGENICITY_LABELS
from locuslake.plans.releases_sql import CLINMAVE
from locuslake.sources.landing_sql import (
    HAS_CANONICAL_TRANSCRIPT,
    HAS_COMPLETE_KEY,
    DOT,
    VARIANT_KEY_SQL,
    PREDICTOR_ROWS,
    real,
    text,
)

CANONICAL_TRANSCRIPTS = f"""
    SELECT {VARIANT_KEY_SQL}, genename, n::INT AS transcript_no,
        {text("string_split(ensembl_transcriptid, ';')[n]", DOT)} AS transcript_id,
        {real("string_split(sift_score, ';')[n]")} AS sift_score,
        {real("string_split(provean_score, ';')[n]")} AS provean_score,
        {text("string_split(sift_pred, ';')[n]", DOT)} AS sift_pred
    FROM (
        SELECT *, generate_subscripts(string_split(vep_canonical, ';'), 1) AS n
        FROM {PREDICTOR_ROWS})
    WHERE string_split(vep_canonical, ';')[n] = 'YES'"""

PREDICTOR_VERDICTS = (
    f"SELECT {VARIANT_KEY_SQL}, {', '.join(PREDICTORS)} FROM {VERDICTS}"
)

_PREDICTOR_PAIRS = " UNION ALL ".join(
    f"""SELECT '{a}_pred' AS predictor_a, '{b}_pred' AS predictor_b, count({a} = {b}) AS both_count,
        count(*) FILTER ({a} = {b}) AS agree_count,
        count(*) FILTER ({a} = 'Damage' AND {b} = 'Damage') AS both_damaging
    FROM verdicts"""
    for a, b in combinations(sorted(PREDICTORS, key=lambda name: f"{name}_pred"), 2)
)

PREDICTOR_AGREEMENT = f"""
    WITH verdicts AS MATERIALIZED (SELECT {", ".join(PREDICTORS)} FROM {VERDICTS} WHERE {HAS_CANONICAL_TRANSCRIPT})
    SELECT *, agree_count / nullif(both_count, 0) AS agreement FROM ({_PREDICTOR_PAIRS})"""

_CONFUSION_MATRICES = " UNION ALL ".join(
    f"""SELECT '{name}' AS predictor,
        count(*) FILTER ({verdict} = 'Damage' AND label = 1) AS tp,
        count(*) FILTER ({verdict} = 'Damage' AND label = 0) AS fp,
        count(*) FILTER ({verdict} = 'NonDamage' AND label = 1) AS fn,
        count(*) FILTER ({verdict} = 'NonDamage' AND label = 0) AS tn
    FROM cases"""
    for name, verdict in [
        *((f"{p}_pred", p) for p in PREDICTORS),
        ("consensus", "consensus"),
    ]
)

PREDICTOR_ACCURACY = f"""
    WITH cases AS MATERIALIZED (
        SELECT label, {", ".join(PREDICTORS)}, CASE WHEN verdict_count = 0 THEN NULL
            WHEN damage_count / verdict_count >= 0.5 THEN 'Damage' ELSE 'NonDamage' END AS consensus
        FROM {VERDICTS} JOIN ({PATHOGENICITY_LABELS}) USING ({VARIANT_KEY_SQL}) WHERE {HAS_CANONICAL_TRANSCRIPT})
    SELECT *, tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity
    FROM ({_CONFUSION_MATRICES})"""

GENE_DAMAGE_SUMMARY = f"""
    SELECT genename, count(*) AS variant_count, count(share) AS voted_count,
        count(*) FILTER (share >= 0.5) AS damaging_count, avg(share) AS mean_share,
        median(score) AS median_cadd
    FROM (
        SELECT genename, max(damage_count / nullif(verdict_count, 0)) AS share,
            max(cadd_phred) AS score
        FROM {VERDICTS} WHERE {HAS_CANONICAL_TRANSCRIPT} AND {HAS_COMPLETE_KEY} AND genename IS NOT NULL
        GROUP BY genename, {VARIANT_KEY_SQL})
    GROUP BY genename"""

TOP_VARIANTS_PER_GENE = f"""
    SELECT genename,
        (row_number() OVER (PARTITION BY genename ORDER BY score DESC, {VARIANT_KEY_SQL}))::INT AS place,
        {VARIANT_KEY_SQL}, score AS cadd_phred
    FROM (
        SELECT genename, {VARIANT_KEY_SQL}, max(cadd_phred) AS score FROM {PREDICTOR_ROWS}
        WHERE {HAS_CANONICAL_TRANSCRIPT} AND {HAS_COMPLETE_KEY} AND genename IS NOT NULL AND cadd_phred IS NOT NULL
        GROUP BY ALL)
    QUALIFY place <= 5"""


def _cume_dist_sql(score_col: str) -> str:
    cume_dist_expr = (
        f"cume_dist() OVER (PARTITION BY {score_col} IS NULL ORDER BY {score_col})"
    )
    return f"CASE WHEN {score_col} IS NOT NULL THEN {cume_dist_expr} END"


RANK_SCORES = f"""
    SELECT {VARIANT_KEY_SQL}, cadd_phred, {_cume_dist_sql("cadd_phred")} AS cadd_rank,
        revel_score, {_cume_dist_sql("revel_score")} AS revel_rank
    FROM (
        SELECT {VARIANT_KEY_SQL}, max(cadd_phred) AS cadd_phred, max(revel_score) AS revel_score
        FROM {PREDICTOR_ROWS} WHERE {HAS_COMPLETE_KEY} GROUP BY ALL)"""

ASSAY_CONCORDANCE = f"""
    WITH measured AS (
        SELECT gene_name, {VARIANT_KEY_SQL}, avg(Functional_score) AS x FROM ({CLINMAVE})
        WHERE gene_name <> '' AND isfinite(Functional_score) GROUP BY ALL),
    predicted AS (SELECT {VARIANT_KEY_SQL}, max(cadd_phred) AS y FROM {PREDICTOR_ROWS} GROUP BY ALL)
    SELECT gene_name, count(*) AS variant_count,
        CASE WHEN isfinite(corr(x, y)) THEN corr(x, y) END AS correlation
    FROM measured JOIN predicted USING ({VARIANT_KEY_SQL}) WHERE y IS NOT NULL GROUP BY gene_name"""
