"""Parse lines from multiple files, each with its own header, into a single table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.errors import SchemaError
from locuslake.functions.evaluation import prevent_filter_pushdown
from locuslake.functions.sqltext import quoted
from locuslake.sources.formats import TextFormat

# The column in which every reader records a row's source file. Its name is unaffected by any
# column name normalization style.
SOURCE_COLUMN = "locuslake_source"

# Exceeding this many distinct column names indicates missing headers or a wrong separator.
MAX_COLUMNS = 20_000


@dataclass(frozen=True)
class HeaderSummary:
    """Header and line count statistics for a set of files.

    Attributes:
        names: The union of column names, ordered by average position; empty if there are no files.
        uniform: Whether every file has exactly these names in this order.
        line_no: The header's line number, if it is the same in every file.
        longest_file: The maximum line count of any file.
        lines: The approximate total line count across all files.
    """

    names: tuple[str, ...]
    uniform: bool
    line_no: int | None
    longest_file: int
    lines: int


def summarize_headers(headers: DataFrame, fmt: TextFormat) -> HeaderSummary:
    """Summarise headers, given one row per file with ``header``, ``header_no`` and ``line_count``.

    Collects only one row per column name, regardless of the number of files or column orderings.
    """
    column_stats = (
        headers.select(
            "header_no", "line_count", fmt.header_names("header").alias("names")
        )
        .selectExpr("*", "posexplode_outer(names) AS (place, name)")
        .filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("avg(place) AS place"),
            F.expr("min(place) = max(place) AS fixed"),
            F.expr("bool_or(array_position(names, name) <= place) AS repeated"),
            F.expr(
                "IF(min(header_no) = max(header_no), min(header_no), NULL) AS header_no"
            ),
            F.expr("max(line_count) AS longest"),
            F.expr("sum(line_count) AS lines"),
        )
        .take(MAX_COLUMNS + 1)
    )
    if len(column_stats) > MAX_COLUMNS:
        raise SchemaError(
            f"the files' first lines hold over {MAX_COLUMNS} different names"
        )
    if duplicate_names := [row.name for row in column_stats if row.repeated]:
        raise SchemaError(f"a header names {duplicate_names} more than once")
    line_numbers = {row.header_no for row in column_stats}
    in_every_file = len({row.files for row in column_stats}) == 1
    return HeaderSummary(
        names=tuple(
            name for _, name in sorted((row.place, row.name) for row in column_stats)
        ),
        uniform=in_every_file and all(row.fixed for row in column_stats),
        line_no=line_numbers.pop() if len(line_numbers) == 1 else None,
        longest_file=max((row.longest for row in column_stats), default=0),
        lines=max((row.lines for row in column_stats), default=0),
    )


def parse_fields_by_position(
    records: DataFrame, fmt: TextFormat, names: Sequence[str]
) -> DataFrame:
    """Parse each ``line`` by position. Missing fields are null; extra fields are ignored."""
    return records.select(
        SOURCE_COLUMN, prevent_filter_pushdown(fields=fmt.split_fields("line"))
    ).selectExpr(
        *(
            f"get(fields, {index}) AS {quoted(name)}"
            for index, name in enumerate(names)
        ),
        SOURCE_COLUMN,
    )


def header_metadata_columns(fmt: TextFormat, summary: HeaderSummary) -> list[Column]:
    """Return the ``header`` metadata columns needed to parse records, computed once per file."""
    metadata_cols = [F.col("header")] if fmt.verbatim else []
    if not summary.uniform:
        header_names = F.array(fmt.header_names("header"))
        target_names = F.lit(list(summary.names))
        indices = F.transform(
            header_names,
            lambda names: F.transform(target_names, partial(_field_index, names)),
        )
        metadata_cols.append(indices[0].alias("places"))
    return metadata_cols


def _field_index(names: Column, name: Column) -> Column:
    return F.array_position(names, name).cast("int") - 1


def parse_fields_by_header(
    records: DataFrame, fmt: TextFormat, summary: HeaderSummary
) -> DataFrame:
    """Parse each ``line`` using its :func:`header_metadata_columns`. Missing columns are null."""
    if fmt.verbatim:
        records = records.filter("line <> header")
    if summary.uniform:
        return parse_fields_by_position(records, fmt, summary.names)
    indexed_names = enumerate(summary.names)
    fields_col = prevent_filter_pushdown(fields=fmt.split_fields("line"))
    return records.select(SOURCE_COLUMN, "places", fields_col).selectExpr(
        *(
            f"get(fields, places[{index}]) AS {quoted(name)}"
            for index, name in indexed_names
        ),
        SOURCE_COLUMN,
    )


def header_error(fmt: TextFormat, required: Sequence[str]) -> Column:
    """Return the validation error for a file's ``header``, or null if it is valid."""
    names = fmt.header_names("header")
    missing = F.array_except(F.lit(list(required)).cast("array<string>"), names)
    distinct_names = F.array_distinct(F.transform(names, lambda name: F.lower(name)))
    return F.when(
        F.size(missing) > 0,
        F.concat(F.lit("the header lacks "), F.array_join(missing, ", ")),
    ).when(F.size(distinct_names) < F.size(names), "the header repeats a name")
