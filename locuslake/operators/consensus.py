"""Damage consensus: count the predictors that call a variant damaging on its canonical transcripts.

All transformations are row-wise, so they need no shuffle and work on batch and streaming input.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.errors import SchemaError
from locuslake.functions import votes
from locuslake.functions.evaluation import prevent_filter_pushdown
from locuslake.functions.sqltext import quoted
from locuslake.operators.names import match_column_names

CANONICAL_FLAGS_COLUMN = "VEP_canonical"
PREDICTOR_TAG = "_pred"
ALOFT_COLUMN = "Aloft_pred"
# MutationTaster uses different prediction codes: "A" is damaging and "P" is benign.
NON_VOTING_PREDICTORS = ("MutationTaster_pred",)

_PARSED_FLAGS_COLUMN = "parsed_flags"


def _is_aloft(name: str) -> bool:
    return name.lower() == ALOFT_COLUMN.lower()


def predictor_columns(df: DataFrame) -> list[str]:
    """Return the voting predictor columns, matched by name so new releases can add predictors."""
    predictors = match_column_names(df, PREDICTOR_TAG, exclude=NON_VOTING_PREDICTORS)
    if not any(map(_is_aloft, predictors)):
        raise SchemaError(
            f"the release has no {ALOFT_COLUMN} column; its predictors are {predictors}"
        )
    return predictors


def with_verdicts(
    df: DataFrame, output_cols: Mapping[str, str], flags: str = CANONICAL_FLAGS_COLUMN
) -> DataFrame:
    """Add a verdict column per predictor. ``output_cols`` maps predictors to output columns."""
    verdicts = {
        output_col: (votes.aloft_vote if _is_aloft(name) else votes.predictor_vote)(
            _PARSED_FLAGS_COLUMN, name
        )
        for name, output_col in output_cols.items()
    }
    parsed = df.withColumn(_PARSED_FLAGS_COLUMN, votes.parse_canonical_flags(flags))
    return parsed.withColumns(verdicts).drop(_PARSED_FLAGS_COLUMN)


def with_verdict_counts(
    df: DataFrame, flags: str = CANONICAL_FLAGS_COLUMN
) -> DataFrame:
    """Add ``damage_count`` (damaging verdicts) and ``verdict_count`` (non-null verdicts)."""
    output_cols = {
        name: f"verdict_of_{index}" for index, name in enumerate(predictor_columns(df))
    }
    counts = prevent_filter_pushdown(
        damage_count=votes.count_matches_across(output_cols.values(), votes.DAMAGE),
        verdict_count=votes.count_non_null_across(output_cols.values()),
    )
    return (
        with_verdicts(df, output_cols, flags)
        .select("*", counts)
        .drop(*output_cols.values())
    )


def damage_consensus(df: DataFrame, flags: str = CANONICAL_FLAGS_COLUMN) -> DataFrame:
    """Add ``DamagePredCount``, formatted as ``<damage_count>_<verdict_count>``."""
    return (
        with_verdict_counts(df, flags)
        .withColumn(
            "DamagePredCount", votes.ratio_label("damage_count", "verdict_count")
        )
        .drop("damage_count", "verdict_count")
    )


def explode_canonical_transcripts(
    df: DataFrame, list_cols: Iterable[str], flags: str = CANONICAL_FLAGS_COLUMN
) -> DataFrame:
    """Explode to one row per canonical transcript, keeping only its token in each of ``list_cols``.

    ``transcript_no`` is the transcript's 1-based position. Lists that are too short yield null.
    """
    positions = votes.parse_canonical_flags(flags)["positions"]
    tokens = {
        name: F.expr(f"get(split({quoted(name)}, ';'), transcript_no - 1)")
        for name in list_cols
    }
    return df.withColumn("transcript_no", F.explode(positions)).withColumns(tokens)
