"""Dataset definition for delimited text from providers not in the catalog."""

from locuslake.datasets.spec import Dataset, Table
from locuslake.sources.formats import TextFormat, resolve_separator


def generic_table(
    name: str = "generic", separator: str = "comma", null_marker: str = ""
) -> Dataset:
    """Any delimited text with a header; column names are preserved and types are inferred."""
    text_format = TextFormat(
        resolve_separator(separator), null_marker=null_marker or None
    )
    return Dataset.of(Table(name, text_format, columns={}))
