"""Tests for column naming, type casting and inference, key normalization and field parsing."""

import math
from datetime import date

import pytest

from locuslake.errors import SchemaError
from locuslake.functions.genomic import parse_gene_key, parse_variant_id
from locuslake.functions.lists import parse_class_lists, split_list
from locuslake.functions.paths import key_from_filename, matches_glob
from locuslake.operators import names
from locuslake.operators.alleles import with_dashed_alleles
from locuslake.operators.filters import filter_primary_chromosomes
from locuslake.operators.inference import infer_types
from locuslake.operators.keys import harmonize_key, to_one_based
from locuslake.operators.values import (
    cast_column_types,
    flatten_newlines,
    nullify_marker,
    fill_nulls_by_key,
)
from locuslake.sources.deliveries import string_schema
from tests.helpers import assert_rows


def texts(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "value string")


def make_empty_df(spark, *columns):
    return spark.createDataFrame([], string_schema(columns))


@pytest.mark.parametrize(
    ("clean", "before", "after"),
    [
        (names.sanitize_collapse, "Types (a; b)", "Types_a_b_"),
        (names.sanitize_each, "Types (a; b)", "Types_(a__b)"),
        (names.sanitize_brackets, "Expression (tissue) ", "Expression_[tissue]_"),
        (lambda df: names.sanitize_brackets(df, trim=True), "__a b_", "_a_b"),
        (names.sanitize_dots, "accession.version", "accession_version"),
    ],
)
def test_sanitizes_column_names(spark, clean, before, after):
    assert clean(make_empty_df(spark, before)).columns == [after]


def test_rename_versioned_applies_first_matching_rule(spark):
    df = make_empty_df(spark, "R1_GENE_END", "R1_GENE", "R1_CLASS", "R1_SVLEN", "GENE")
    expected = ["variant_end", "symbol", "variant_class", "svlen", "GENE"]
    assert names.rename_versioned(df, "R1").columns == expected


def test_name_collision_error_reports_both_columns(spark):
    with pytest.raises(SchemaError, match="'a b' and 'A;b'"):
        names.sanitize_collapse(make_empty_df(spark, "a b", "A;b"))


def test_select_and_drop_match_exact_column_names(spark):
    df = make_empty_df(spark, "symbol", "a.b", "x`y_pred", "Skip_pred")
    assert names.drop_columns(df, ["SYMBOL", "a.b"]).columns == [
        "symbol",
        "x`y_pred",
        "Skip_pred",
    ]
    assert names.select_by_pattern(df, "_pred", exclude=["skip_pred"]).columns == [
        "x`y_pred"
    ]
    with pytest.raises(SchemaError, match="missing columns"):
        names.select_columns(df, ["SYMBOL"])


@pytest.mark.usefixtures("any_ansi_mode")
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            {
                "12": 12,
                " 12 ": 12,
                "+7": 7,
                "12.7": 12,
                "-0.9": 0,
                str(2**63 - 1): 2**63 - 1,
            },
            ["12?", "1e3", ".5", "", "1 2", "١٢", str(2**63), "1.2.3"],
        ),
        ("int", {"-2147483648": -(2**31)}, ["2147483648"]),
        (
            "double",
            {"1e-3": 0.001, " .5": 0.5, "5.": 5.0, "-2": -2.0},
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", "n/a", "."],
        ),
        ("float", {"0.5": 0.5}, ["1e39"]),
        ("date", {"2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "2024", "2024-1-1"]),
        ("boolean", {"TRUE": True, "false": False}, ["1", "yes", "t"]),
    ],
)
def test_cast_parses_valid_values_and_nullifies_invalid(
    spark, kind, readable, unreadable
):
    df = texts(spark, *readable, *unreadable).selectExpr("value AS text", "value")
    assert dict(
        cast_column_types(df, {"value": kind}).collect()
    ) == readable | dict.fromkeys(unreadable)


def test_nan_marker_is_nan_only_in_floating_point_columns(spark):
    df = spark.createDataFrame([("NA", "NA", "NA")], "a string, b string, c string")
    double, integer, text = cast_column_types(
        df, {"a": "double", "b": "int"}, nan_marker="NA"
    ).first()
    assert math.isnan(double) and integer is None and text == "NA"


@pytest.mark.usefixtures("any_ansi_mode")
def test_nullify_marker_skips_excluded_and_numeric_columns(spark):
    df = spark.createDataFrame(
        [("-", "-", 1), ("", "", 2)], "a string, strand string, n int"
    )
    assert_rows(
        nullify_marker(df, "-", except_=["strand"]), [(None, "-", 1), (None, None, 2)]
    )


def test_fill_nulls_by_key_fills_only_nulls_with_matching_key(spark):
    unchanged_rows = [("A", 7), ("a", None), (None, None)]
    df = spark.createDataFrame([("A", None), *unchanged_rows], "g string, n long")
    assert_rows(fill_nulls_by_key(df, "g", "n", {"A": 1}), [("A", 1), *unchanged_rows])


def test_flatten_newlines_replaces_only_line_feeds(spark):
    assert_rows(flatten_newlines(texts(spark, "a\r\n\nb")), [("a\r  b",)])


@pytest.mark.usefixtures("any_ansi_mode")
def test_harmonize_key_casts_types_and_strips_chr_prefix(spark):
    chromosomes = [
        "chr1",
        "X",
        "chrM",
        "chr1_alt",
        "Chr2",
        "chrchr3",
        "4chr",
        "chr",
        None,
    ]
    harmonized_df = harmonize_key(texts(spark, *chromosomes), {"chromosome": "value"})
    expected = ["1", "X", "M", "1_alt", "Chr2", "chr3", "4chr", None, None]
    assert_rows(harmonized_df, zip(expected))
    assert_rows(filter_primary_chromosomes(harmonized_df), [("1",), ("X",)])

    numeric_df = spark.createDataFrame([(7, 12)], "c int, p int")
    with_source_df = harmonize_key(
        numeric_df, {"chromosome": "c", "start": "p"}, keep_source=["p"]
    )
    assert with_source_df.dtypes == [
        ("chromosome", "string"),
        ("p", "int"),
        ("start", "bigint"),
    ]
    assert_rows(with_source_df, [("7", 12, 12)])


def test_bed_starts_become_one_based(spark):
    df = spark.createDataFrame([(0, 10), (2**31 - 1, 5)], "start int, end int")
    assert_rows(to_one_based(df), [(1, 10), (None, 5)])


@pytest.mark.usefixtures("any_ansi_mode")
@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            parse_gene_key,
            {"12_ABC": ("12", "ABC"), "12_AB_C": ("12", "AB"), "12": ("12", None)},
        ),
        (
            parse_variant_id,
            {
                "chrY-100-A-G": ("Y", 100, "A", "G"),
                "Y-x-A": ("Y", None, "A", None),
                None: (None,) * 4,
            },
        ),
        (
            parse_class_lists,
            {
                "DM[a,b]~DM?[c]~DP[]": (["a", "b"], ["c"], [""], None, None, None),
                "DP[x]~DM?[y": ([""], ["y"], None, None, None, None),
                None: (None,) * 6,
            },
        ),
        (
            lambda column: {"list": split_list(column, "|")},
            {"a|| b|": (["a", "", " b", ""],)},
        ),
    ],
)
def test_parses_delimited_fields(spark, parse, cases):
    assert_rows(texts(spark, *cases).select(*parse("value").values()), cases.values())


def test_filename_key_extraction_and_glob_matching(spark):
    df = texts(spark, "x/variants_A (1).csv", "variants_dir/other.csv", "a.tar.gz")
    gene = key_from_filename("value", r"variants_(.*)\.csv")
    result_df = df.select(gene, matches_glob("value", "*.{tar.gz,(?).csv}"))
    assert_rows(result_df, [("A (1)", False), ("", False), ("", True)])


def test_converts_indels_to_dash_notation(spark):
    long_allele = "ACGT" * 5000
    expected = [
        (10, "CG", "C", 11, 11, "G", "-"),
        (10, "C", "CTT", 10, 10, "-", "TT"),
        (10, "CGA", "CA", 11, 11, "G", "-"),
        (10, "A", "TA", 9, 9, "-", "T"),
        (10, "AC", "GGT", 10, 11, "AC", "GGT"),
        (10, "AAA", "AA", 12, 12, "A", "-"),
        (10, long_allele + "G", long_allele, 20_010, 20_010, "G", "-"),
    ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], ["start", "reference", "alternate"]
    )
    assert_rows(with_dashed_alleles(df), expected)


def test_single_value_widens_inferred_type(spark):
    columns = {
        "int": ("1", "-2"),
        "bigint": ("1", "3000000000"),
        "double": ("1", "12.0"),
        "boolean": ("TRUE", None),
        "date": ("2024-01-08", "2024-02-29"),
        "timestamp": ("2024-01-08", "2024-01-08 10:00:00"),
        "string": ("1", "true"),
        "empty": (None, None),
    }
    df = spark.createDataFrame(
        list(zip(*columns.values())), string_schema(list(columns))
    )
    assert infer_types(df, list(columns)) == {name: name for name in columns} | {
        "empty": "string"
    }
    assert infer_types(df, ["int"], fixed={"int": "double"}) == {"int": "double"}
    with pytest.raises(SchemaError, match="stored as bigint"):
        infer_types(df, ["double"], fixed={"double": "bigint"})


def test_infers_string_when_cast_would_be_lossy(spark):
    values = ["007", " 12 ", "+1", "1" * 23, "1e999", "00.5", "12E3"]
    values += ["2023-02-29", "2024-01-08 25:00"]
    columns = {f"c{i}": (value, None) for i, value in enumerate(values)} | {
        "mix": ("9" * 17, "0.5")
    }
    df = spark.createDataFrame(
        list(zip(*columns.values())), string_schema(list(columns))
    )
    assert set(infer_types(df, list(columns)).values()) == {"string"}
