"""Aggregate a predictor's per-transcript calls into one label per variant by majority vote.

Calls and canonical flags are ``;``-delimited lists with one token per transcript, aligned by
position. The vote functions take the name of a column produced by :func:`parse_canonical_flags`,
so each row's flags are parsed once regardless of the number of predictors.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from locuslake.functions.sqltext import column, literal, quoted

DAMAGE = "Damage"
NON_DAMAGE = "NonDamage"
CANONICAL_FLAG = "YES"

# The letter codes that predictors use for their calls; any other token is ignored.
DAMAGING_CALLS = ("D", "P", "H", "M", "U")
BENIGN_CALLS = ("T", "B", "N", "L", "A")
# ALoFT uses words instead of letter codes.
ALOFT_DAMAGING_WORDS = ("Dominant", "Recessive")
ALOFT_BENIGN_WORD = "Tolerant"

# The accumulator packs both counts into one bigint: damaging in the high 32 bits, benign in the low.
_DAMAGING_UNIT = 1 << 32


def parse_canonical_flags(flags: str) -> Column:
    """Parse a flag list into ``transcripts`` (its length) and 1-based canonical ``positions``."""
    tokens = f"split({quoted(flags)}, ';')"
    positions_or_zero = (
        f"transform({tokens}, (flag, i) -> IF(flag = '{CANONICAL_FLAG}', i + 1, 0))"
    )
    positions = f"array_remove({positions_or_zero}, 0)"
    return F.expr(f"struct(size({tokens}) AS transcripts, {positions} AS positions)")


def _vote_label_sql(damaging_count: str, benign_count: str) -> str:
    return (
        f"CASE WHEN {benign_count} > {damaging_count} THEN '{NON_DAMAGE}'"
        f" WHEN {damaging_count} > 0 THEN '{DAMAGE}' END"
    )


def vote_label(damaging_col: str, benign_col: str) -> Column:
    """Return the majority label from two vote counts. Ties are damaging; no votes yields null."""
    return F.expr(_vote_label_sql(quoted(damaging_col), quoted(benign_col)))


def _verdict_sql(array_sql: str, vote_sql: str) -> str:
    label = _vote_label_sql(f"tally DIV {_DAMAGING_UNIT}", f"tally % {_DAMAGING_UNIT}")
    return f"aggregate({array_sql}, 0L, (tally, voter) -> tally + {vote_sql}, tally -> {label})"


def _letter_vote_sql(token: str, damaging_value: str, benign_value: str) -> str:
    values_by_call = dict.fromkeys(DAMAGING_CALLS, damaging_value) | dict.fromkeys(
        BENIGN_CALLS, benign_value
    )
    entries = ", ".join(f"'{call}', {value}" for call, value in values_by_call.items())
    return f"map({entries})[{token}]"


def predictor_vote(flags: str, calls: str) -> Column:
    """Return the majority label for a predictor that uses letter codes.

    Only calls on canonical transcripts are counted. A list with fewer calls than transcripts can't
    be aligned (some predictors make one call per variant), so all of its calls are counted.
    """
    flags, calls = quoted(flags), quoted(calls)

    def token_at(position: str) -> str:
        return f"substring_index(substring_index({calls}, ';', {position}), ';', -1)"

    def majority_vote_sql(array_sql: str, token: str) -> str:
        return _verdict_sql(
            array_sql,
            f"coalesce({_letter_vote_sql(token, f'{_DAMAGING_UNIT}L', '1L')}, 0L)",
        )

    # Fast path for the common single-call case: it needs no aggregate(), so codegen still applies.
    def single_vote_sql(token: str) -> str:
        return _letter_vote_sql(token, literal(DAMAGE), literal(NON_DAMAGE))

    has_too_few_calls = (
        f"substring_index({calls}, ';', {flags}.transcripts - 1) = {calls}"
    )
    return F.expr(f"""CASE
            WHEN {flags}.positions IS NULL OR {calls} IS NULL THEN NULL
            WHEN {flags}.transcripts > 1 AND NOT contains({calls}, ';') THEN {single_vote_sql(calls)}
            WHEN {has_too_few_calls} THEN {majority_vote_sql(f"split({calls}, ';')", "voter")}
            WHEN size({flags}.positions) = 1 THEN {single_vote_sql(token_at(f"{flags}.positions[0]"))}
            ELSE {majority_vote_sql(f"{flags}.positions", token_at("voter"))}
        END""")


def aloft_vote(flags: str, calls: str) -> Column:
    """Return ALoFT's majority label over canonical transcripts. A call can count for both labels."""
    flags, calls = quoted(flags), quoted(calls)
    token = f"get(split({calls}, ';'), voter - 1)"
    is_damaging = " OR ".join(
        f"contains({token}, '{word}')" for word in ALOFT_DAMAGING_WORDS
    )
    is_benign = (
        f"contains({token}, '{ALOFT_BENIGN_WORD}') AND NOT contains({token}, '|')"
    )
    vote_sql = f"IF({is_damaging}, {_DAMAGING_UNIT}, 0) + IF({is_benign}, 1, 0)"
    # ALoFT only calls loss-of-function variants, so most rows have no call and can skip the split.
    words = (*ALOFT_DAMAGING_WORDS, ALOFT_BENIGN_WORD)
    has_call = " OR ".join(f"contains({calls}, '{word}')" for word in words)
    return F.expr(
        f"IF({has_call}, {_verdict_sql(f'{flags}.positions', vote_sql)}, NULL)"
    )


def count_non_null_across(names: Iterable[str]) -> Column:
    """Count how many of the given columns are non-null in each row."""
    return F.expr(
        " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in names) or "0"
    )


def count_matches_across(names: Iterable[str], value: str) -> Column:
    """Count how many of the given columns equal ``value`` in each row."""
    return F.expr(
        " + ".join(f"int({quoted(name)} <=> {literal(value)})" for name in names) or "0"
    )


def ratio_label(numerator: Column | str, denominator: Column | str) -> Column:
    """Format two counts as ``<numerator>_<denominator>``."""
    return F.concat(
        column(numerator).cast("string"), F.lit("_"), column(denominator).cast("string")
    )
