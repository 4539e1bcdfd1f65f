"""DuckDB SQL implementation of the damage consensus."""

from locuslake.sources.landing_sql import PREDICTOR_ROWS

PREDICTORS = (
    *("sift", "sift4g", "polyphen2_hdiv", "polyphen2_hvar", "lrt", "mutationassessor"),
    *("fathmm", "provean", "metasvm", "primateai", "alphamissense", "aloft"),
)


def verdict_sql(predictor: str) -> str:
    """Build SQL for one predictor's verdict on a ``dbnsfp_variants`` row."""
    flags = "string_split(vep_canonical, ';')"
    tokens = f"string_split({predictor}_pred, ';')"
    votes = f"list_filter({tokens}, lambda t, i: {flags}[i] = 'YES')"
    if predictor == "aloft":
        is_damaging = "contains(v, 'Dominant') OR contains(v, 'Recessive')"
        is_benign = "contains(v, 'Tolerant') AND NOT contains(v, '|')"
    else:
        votes = f"CASE WHEN len({tokens}) < len({flags}) THEN {tokens} ELSE {votes} END"
        is_damaging = "v IN ('D', 'P', 'H', 'M', 'U')"
        is_benign = "v IN ('T', 'B', 'N', 'L', 'A')"
    num_damaging = f"len(list_filter({votes}, lambda v: {is_damaging}))"
    num_benign = f"len(list_filter({votes}, lambda v: {is_benign}))"
    return f"CASE WHEN {num_benign} > {num_damaging} THEN 'NonDamage' WHEN {num_damaging} > 0 THEN 'Damage' END"


VERDICTS = f"""(
    SELECT *,
        len(list_filter([{", ".join(PREDICTORS)}], lambda v: v = 'Damage'))::INT AS damage_count,
        list_count([{", ".join(PREDICTORS)}])::INT AS verdict_count
    FROM (
        SELECT *, {", ".join(f"{verdict_sql(name)} AS {name}" for name in PREDICTORS)}
        FROM {PREDICTOR_ROWS}))"""

DAMAGE_PRED_COUNT = "damage_count || '_' || verdict_count AS DamagePredCount"
