"""Select and rename columns. Matching is case-sensitive regardless of the session setting."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from locuslake.errors import SchemaError
from locuslake.functions.sqltext import quoted

# Characters that the sanitizers replace with an underscore.
COLLAPSED_CHARACTERS = r"[\s,;{}()=]+"
SINGLE_CHARACTERS = r"[ ,;=]"

# Canonical names for versioned headers, keyed by substring. The first match applies.
VERSIONED_NAMES = {"END": "variant_end", "GENE": "symbol", "CLASS": "variant_class"}


def rename_with(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``rename_fn``; raise ``SchemaError`` if the new names collide."""
    new_names = [rename_fn(name) for name in df.columns]
    new_to_old: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        if new.lower() in new_to_old:
            raise SchemaError(
                f"columns {new_to_old[new.lower()]!r} and {old!r} both become {new!r}"
            )
        new_to_old[new.lower()] = old
    return df.toDF(*new_names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order. Missing columns are ignored."""
    return rename_with(df, lambda name: mapping.get(name, name))


def rename_versioned(df: DataFrame, version: str) -> DataFrame:
    """Rename headers containing ``<version>_`` to version-independent names."""
    tag = f"{version}_"

    def normalize_name(name: str) -> str:
        matches = (
            new for substring, new in VERSIONED_NAMES.items() if substring in name
        )
        return next(matches, name.replace(tag, "").lower())

    return rename_columns(
        df, {name: normalize_name(name) for name in df.columns if tag in name}
    )


def sanitize_collapse(df: DataFrame) -> DataFrame:
    """Replace each run of whitespace or ``,;{}()=`` in column names with one underscore."""
    return rename_with(df, lambda name: re.sub(COLLAPSED_CHARACTERS, "_", name))


def sanitize_each(df: DataFrame) -> DataFrame:
    """Replace each space, comma, ``;`` or ``=`` in column names with an underscore."""
    return rename_with(df, lambda name: re.sub(SINGLE_CHARACTERS, "_", name))


def sanitize_brackets(df: DataFrame, trim: bool = False) -> DataFrame:
    """Replace parentheses with brackets and spaces with underscores in column names.

    With ``trim``, also strip one leading and one trailing underscore from the result.
    """
    replacements = str.maketrans("() ", "[]_")

    def sanitize(name: str) -> str:
        name = name.translate(replacements)
        return name.removeprefix("_").removesuffix("_") if trim else name

    return rename_with(df, sanitize)


def sanitize_dots(df: DataFrame) -> DataFrame:
    """Replace dots in column names with underscores, since SQL parses dots as field access."""
    return rename_with(df, lambda name: name.replace(".", "_"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the given columns are missing."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"missing columns {missing_cols}; the table has {df.columns}")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select exactly the given columns, in order."""
    names = list(names)
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, ``SYMBOL`` doesn't match ``symbol``."""
    cols_to_drop = set(names)
    return select_columns(df, (name for name in df.columns if name not in cols_to_drop))


def match_column_names(
    df: DataFrame, substring: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return column names containing ``substring``; ``exclude`` is applied case-insensitively."""
    excluded = {name.lower() for name in exclude}
    return [
        name
        for name in df.columns
        if substring in name and name.lower() not in excluded
    ]


def select_by_pattern(
    df: DataFrame, substring: str, exclude: Iterable[str] = ()
) -> DataFrame:
    """Select the columns returned by :func:`match_column_names`."""
    return select_columns(df, match_column_names(df, substring, exclude))
