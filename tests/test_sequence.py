"""Test indel left alignment against a naive implementation that shifts one base at a time."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from locuslake.plans.sequence import left_align_indels
from locuslake.sources.landing_sql import (
    CLINICAL_RECORDS,
    HAS_COMPLETE_KEY,
    DOT,
    FREQUENCIES,
    VARIANT_KEY_SQL,
    variant_key,
)
from tests.helpers import assert_rows, run_sql

REPORTED_KEYS = f"""
    FROM (SELECT {VARIANT_KEY_SQL} FROM {CLINICAL_RECORDS} UNION SELECT {VARIANT_KEY_SQL} FROM {FREQUENCIES}
        UNION SELECT {variant_key("chrom", "pos", "ref_allele", "alt_allele", DOT)}
        FROM indel_calls)
    WHERE {HAS_COMPLETE_KEY}"""


def read_reference_bases(folder):
    bases_by_chrom = {}
    for segment in pq.read_table(f"{folder}/reference_sequence.parquet").to_pylist():
        chrom_bases = bases_by_chrom.setdefault(
            segment["chrom"].removeprefix("chr"), {}
        )
        for pos, base in enumerate(segment["bases"].upper(), segment["seq_start"]):
            is_unambiguous = base in "ACGT" and chrom_bases.get(pos, base) == base
            chrom_bases[pos] = base if is_unambiguous else None
    return bases_by_chrom


def left_align_variant(chrom_bases, start, ref, alt):
    reference_bases = [
        chrom_bases.get(start + offset) for offset in range(max(1, len(ref)))
    ]
    if None in reference_bases or not "".join(reference_bases).startswith(ref):
        return (
            "no_sequence" if None in reference_bases else "mismatch",
            None,
            None,
            None,
        )
    start += not ref
    while ref and alt and ref[-1] == alt[-1]:
        ref, alt = ref[:-1], alt[:-1]
    while ref and alt and ref[0] == alt[0]:
        start, ref, alt = start + 1, ref[1:], alt[1:]
    if ref and alt:
        return "complex", None, None, None
    indel_seq = ref or alt
    while chrom_bases.get(start - 1) == indel_seq[-1]:
        start, indel_seq = start - 1, indel_seq[-1] + indel_seq[:-1]
    return ("ok", start, indel_seq, "-") if ref else ("ok", start - 1, "-", indel_seq)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_left_alignment_matches_naive_implementation(
    spark, data_root, odd_folder, tables
):
    folder = odd_folder if tables == "odd" else str(data_root / "sf0.01")
    bases_by_chrom = read_reference_bases(folder)
    rows = []
    for key in run_sql(folder, REPORTED_KEYS).fetchall():
        ref, alt = (allele.upper().strip("-") for allele in key[2:])
        if len(ref) != len(alt) and all(
            re.fullmatch("-|[ACGTacgt]+", allele) for allele in key[2:]
        ):
            rows.append(
                (
                    key,
                    left_align_variant(
                        bases_by_chrom.get(key[0], {}), key[1], ref, alt
                    ),
                )
            )
    representation_counts = Counter(
        (key[0], result) for key, result in rows if result[0] == "ok"
    )
    assert max(representation_counts.values()) > 1
    expected = [
        (*key, *result, representation_counts.get((key[0], result)))
        for key, result in rows
    ]
    assert_rows(left_align_indels(spark, folder), expected)
