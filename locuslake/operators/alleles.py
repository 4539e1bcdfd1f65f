"""Convert between the two indel representations used by data providers."""

from pyspark.sql import DataFrame


def common_prefix_length(left: str, right: str) -> str:
    """Build SQL for the common prefix length of two strings. At least one must be non-empty."""
    char_matches = f"zip_with(split({left}, ''), split({right}, ''), (a, b) -> a <=> b)"
    return f"int(array_position(array_append({char_matches}, false), false)) - 1"


def with_dashed_alleles(df: DataFrame) -> DataFrame:
    """Convert anchored indels (``CG`` to ``C``) to dash notation (``G`` to ``-``).

    Trims the alleles' common prefix, then their common suffix. Insertions are positioned at the
    preceding base. Adds ``dashed_start``, ``dashed_end``, ``dashed_reference`` and
    ``dashed_alternate``; the alleles must be non-empty ASCII.
    """

    def trim_allele(allele: str) -> str:
        length = f"length({allele}) - prefix - suffix"
        return f"IF({length} = 0, '-', substr({allele}, prefix + 1, {length})) AS dashed_{allele}"

    with_prefix = df.selectExpr(
        "*", f"{common_prefix_length('reference', 'alternate')} AS prefix"
    )
    suffix_length = common_prefix_length("reverse(reference)", "reverse(alternate)")
    max_suffix_length = "least(length(reference), length(alternate)) - prefix"
    return with_prefix.selectExpr(
        "*", f"least({suffix_length}, {max_suffix_length}) AS suffix"
    ).selectExpr(
        "* EXCEPT (prefix, suffix)",
        "try_add(start, least(prefix, length(reference) - suffix - 1)) AS dashed_start",
        "try_add(start, length(reference) - suffix - 1) AS dashed_end",
        trim_allele("reference"),
        trim_allele("alternate"),
    )
