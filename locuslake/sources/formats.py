"""Delimited text dialects used by providers, and the Spark expressions that parse them."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from locuslake.functions.sqltext import literal, quoted

NAMED_SEPARATORS = {"comma": ",", "tab": "\t", "semicolon": ";", "pipe": "|"}

# A double-quoted field, with embedded quotes escaped by doubling.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
# A record whose quoted fields may contain newlines.
MULTILINE_RECORD = r'(?:[^"\n]++|"[^"]*+"|")++'
# The UTF-8 BOM that some editors prepend to a file.
BYTE_ORDER_MARK = "X'EFBBBF'"


def resolve_separator(name: str) -> str:
    """Resolve ``comma``, ``tab``, ``semicolon`` or ``pipe`` (case-insensitive) to its character.

    Any other value is returned unchanged as a literal separator.
    """
    return NAMED_SEPARATORS.get(name.lower(), name)


@dataclass(frozen=True)
class TextFormat:
    """The dialect of a delimited file. Whitespace-only lines are always skipped.

    Attributes:
        separator: The field delimiter.
        header: Whether each file starts with a header. If not, fields are mapped by position.
        null_marker: String treated as null, like an empty field.
        marker_exempt: Columns in which ``null_marker`` is an ordinary value.
        nan_marker: String parsed as NaN in floating-point columns and preserved in string columns.
        comment: Lines that start with this character are skipped.
        quoting: Whether double quotes enclose fields. If not, they are literal characters.
        trim: Whether to trim spaces around each field.
        multiline: Whether a quoted field can contain line breaks.
        all_quoted: Whether every field is quoted. Only then does Spark's CSV reader keep the CR of
            a quoted line break in a file whose records end in CRLF.
        verbatim: Keep empty fields as empty strings, and skip every line that repeats the header.
    """

    separator: str = "\t"
    header: bool = True
    null_marker: str | None = None
    marker_exempt: tuple[str, ...] = ()
    nan_marker: str | None = None
    comment: str | None = None
    quoting: bool = True
    trim: bool = False
    multiline: bool = False
    all_quoted: bool = False
    verbatim: bool = False

    def csv_options(self) -> dict[str, str | bool]:
        """Return the Spark CSV reader options for reading this dialect's fields as strings."""
        options = {
            "sep": self.separator.replace("\\", "\\\\"),
            "header": self.header,
            "quote": '"' if self.quoting else "",
            "escape": '"',
            "multiLine": self.multiline,
            "ignoreLeadingWhiteSpace": self.trim,
            "ignoreTrailingWhiteSpace": self.trim,
            # Fail on a header mismatch instead of loading values into the wrong columns.
            "enforceSchema": False,
        }
        if self.multiline:
            # Distinguish a quoted empty field from the fields of a blank line.
            options["nullValue"] = "\0"
        if self.all_quoted:
            options["lineSep"] = "\n"
        return {**options, "comment": self.comment} if self.comment else options

    def is_significant(self, line_col: str) -> Column:
        """Return a predicate that is true when ``line_col`` is neither blank nor a comment."""
        return F.expr(self._significant(quoted(line_col)))

    def significant_lines(self, content_col: str) -> Column:
        """Split the file in ``content_col`` into its header and records, without line endings."""
        data = quoted(content_col)
        text = f"string(IF(substr({data}, 1, 3) = {BYTE_ORDER_MARK}, substr({data}, 4), {data}))"
        if self.multiline:
            records = f"regexp_extract_all({text}, {literal(MULTILINE_RECORD)}, 0)"
            lines = (
                rf"transform({records}, record -> regexp_replace(record, '\r\\z', ''))"
            )
        else:
            lines = rf"split({text}, IF(contains({text}, '\r'), '\r?\n', '\n'))"
        return F.expr(f"filter({lines}, line -> {self._significant('line')})")

    def split_fields(self, line_col: str) -> Column:
        """Split ``line_col`` into fields. Only lines with quotes use the slower regex tokenizer."""
        return F.expr(self._fields(quoted(line_col)))

    def header_names(self, line_col: str) -> Column:
        """Parse column names from a header line. Blank names default to ``_c<position>``."""
        name = "trim(name)" if self.trim else "name"
        name_lambda = (
            f"(name, place) -> IF({name} = '', concat('_c', string(place)), {name})"
        )
        return F.expr(f"transform({self._fields(quoted(line_col))}, {name_lambda})")

    def _significant(self, line: str) -> str:
        condition = rf"{line} RLIKE '\\S'"
        if self.comment:
            condition += f" AND NOT startswith({line}, {literal(self.comment)})"
        return condition

    def _fields(self, line: str) -> str:
        separator = re.escape(self.separator)
        simple_split = f"split({line}, {literal(separator)})"
        if not self.quoting:
            return simple_split
        quoted_pattern = f" *{QUOTED_FIELD} *" if self.trim else QUOTED_FIELD
        field_pattern = literal(
            rf"(?s){separator}({quoted_pattern}(?={separator}|\z)|(?:(?!{separator}).)*+)"
        )
        tokens = f"regexp_extract_all(concat({literal(self.separator)}, {line}), {field_pattern}, 1)"
        anchored_pattern = literal(rf"^{quoted_pattern}\z")
        unescaped = (
            """replace(substring(trim(token), 2, length(trim(token)) - 2), '""', '"')"""
        )
        unquoted = f"transform({tokens}, token -> IF(token RLIKE {anchored_pattern}, {unescaped}, token))"
        return f"""IF(contains({line}, '"'), {unquoted}, {simple_split})"""
