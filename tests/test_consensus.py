"""Tests for predictor majority voting and the damage consensus."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locuslake.errors import SchemaError
from locuslake.functions.votes import vote_label
from locuslake.operators.consensus import (
    explode_canonical_transcripts,
    damage_consensus,
    with_verdicts,
)
from locuslake.sources.deliveries import string_schema
from tests.helpers import assert_rows

LETTER_CASES = [
    ("YES", "D", "Damage"),
    (".;YES", "D;T", "NonDamage"),
    ("YES;YES", "D;T", "Damage"),
    ("YES;YES;YES", "D;B;N", "NonDamage"),
    (".;YES", "D;.", None),
    (".;.;YES", "D", "Damage"),
    ("YES;.;.", "T;D", "Damage"),
    ("YES", "T;D;D", "NonDamage"),
    ("YES", "A", "NonDamage"),
    ("YES", "U", "Damage"),
    ("YES", "LP", None),
    ("YES", "d", None),
    ("YES", None, None),
    (None, "D", None),
    ("YES;.", "T;", "NonDamage"),
    ("YESX", "D", None),
]
ALOFT_CASES = [
    ("YES", "Recessive", "Damage"),
    (".;YES", "Dominant;Tolerant", "NonDamage"),
    ("YES", "Tolerant|Recessive", "Damage"),
    ("YES", "Tolerant|Tolerant", None),
    (".;.;YES", "Dominant", None),
    ("YES;YES", "Tolerant;Dominant", "Damage"),
    ("YES;YES", "Tolerant/Dominant;Tolerant", "NonDamage"),
    ("YES", ".", None),
    (None, "Dominant", None),
]


def check_verdicts(spark, predictor, cases):
    schema = string_schema(["VEP_canonical", predictor])
    df = spark.createDataFrame([case[:2] for case in cases], schema)
    assert_rows(with_verdicts(df, {predictor: "verdict"}), cases)


@pytest.mark.usefixtures("any_ansi_mode")
def test_verdicts_match_truth_tables(spark):
    check_verdicts(spark, "SIFT_pred", LETTER_CASES)
    check_verdicts(spark, "Aloft_pred", ALOFT_CASES)


def reference_majority_verdict(
    canonical_flags: list[str], predictions: list[str]
) -> str | None:
    weights = dict.fromkeys("DPHMU", 1) | dict.fromkeys("TBNLA", -1)
    is_aligned = len(predictions) >= len(canonical_flags)
    votes = [
        weights[prediction]
        for i, prediction in enumerate(predictions)
        if prediction in weights
        and (not is_aligned or canonical_flags[i : i + 1] == ["YES"])
    ]
    return ("NonDamage" if sum(votes) < 0 else "Damage") if votes else None


def token_lists(*tokens):
    return st.lists(st.sampled_from(tokens), min_size=1, max_size=6)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            token_lists("YES", ".", "", "YESX"), token_lists(*"DUTA.é", "", "DT")
        ),
        min_size=50,
        max_size=100,
    )
)
def test_letter_verdicts_match_reference_implementation(spark, rows):
    cases = [(*map(";".join, row), reference_majority_verdict(*row)) for row in rows]
    check_verdicts(spark, "SIFT_pred", cases)


def test_vote_label(spark):
    cases = [(2, 1, "Damage"), (1, 1, "Damage"), (0, 1, "NonDamage"), (0, 0, None)]
    df = spark.createDataFrame([case[:2] for case in cases], "d int, b int")
    assert_rows(df.select("*", vote_label("d", "b")), cases)


def test_consensus_finds_predictors_by_name_and_keeps_all_columns(spark):
    predictors = [
        "a.1_pred",
        "b-c_pred_v2",
        "c_pred",
        "MutationTaster_pred",
        "Aloft_pred",
    ]
    columns = ["VEP_canonical", *predictors]
    rows = [(".;YES", "T;D", "D;B", None, "D;D", ".;Recessive"), ("YES", *[None] * 5)]
    result_df = damage_consensus(spark.createDataFrame(rows, string_schema(columns)))
    assert result_df.columns == [*columns, "DamagePredCount"]
    assert_rows(result_df, [(*rows[0], "2_3"), (*rows[1], "0_0")])


def test_consensus_requires_aloft_column(spark):
    with pytest.raises(SchemaError, match="Aloft_pred"):
        damage_consensus(
            spark.createDataFrame([], "VEP_canonical string, SIFT_pred string")
        )


def test_canonical_values_align_by_position(spark):
    df = spark.createDataFrame(
        [("YES;.;YES", "a;b"), (".", "c")], ["VEP_canonical", "ids"]
    )
    result_df = explode_canonical_transcripts(df, ["ids"]).select(
        "transcript_no", "ids"
    )
    assert_rows(result_df, [(1, "a"), (3, None)])
