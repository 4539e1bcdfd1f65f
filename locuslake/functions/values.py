"""SQL expressions for casting strings to typed values.

Malformed or out-of-range values become null. Formats are validated with regexes because Spark's
casts depend on ANSI mode and are too lenient: they accept ``NaN``, ``1d``, or ``2024`` as a date.
"""

from locuslake.errors import SchemaError
from locuslake.functions.sqltext import literal

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
INTEGER_WITH_FRACTION_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]*)? *\z"
REAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9:.]+(?:Z|[+-][0-9:]+)?)?\z"
)
BOOLEAN_PATTERN = r"^(?i:true|false)\z"


def _cast_if_matches(expr: str, pattern: str, type_name: str) -> str:
    return f"IF({expr} RLIKE {literal(pattern)}, try_cast({expr} AS {type_name}), NULL)"


def cast_value(expr: str, type_name: str, nan_marker: str | None = None) -> str:
    """Build SQL that casts the string expression ``expr`` to ``type_name``.

    Integer casts truncate the fractional part. Floating-point values must be finite, except that
    ``nan_marker`` maps to NaN.
    """
    match type_name:
        case "string":
            return expr
        case "int" | "bigint":
            integer_sql = f"try_cast(substring_index({expr}, '.', 1) AS {type_name})"
            return f"IF({expr} RLIKE {literal(INTEGER_WITH_FRACTION_PATTERN)}, {integer_sql}, NULL)"
        case "float" | "double":
            cast_sql = f"try_cast({expr} AS {type_name})"
            is_finite = f"{expr} RLIKE {literal(REAL_PATTERN)} AND abs({cast_sql}) < double('Infinity')"
            float_sql = f"IF({is_finite}, {cast_sql}, NULL)"
            if nan_marker is None:
                return float_sql
            return (
                f"IF({expr} = {literal(nan_marker)}, {type_name}('NaN'), {float_sql})"
            )
        case "date":
            return _cast_if_matches(expr, DATE_PATTERN, type_name)
        case "timestamp":
            return _cast_if_matches(expr, TIMESTAMP_PATTERN, type_name)
        case "boolean":
            return _cast_if_matches(expr, BOOLEAN_PATTERN, type_name)
    supported_types = "string, int, bigint, float, double, date, timestamp or boolean"
    raise SchemaError(f"text can't be read as {type_name!r}, only as {supported_types}")


def infer_narrowest_type(expr: str) -> str:
    """Build SQL that returns the narrowest type name for ``expr``, or null for null input."""
    return f"""CASE
        WHEN {expr} IS NULL THEN NULL
        WHEN {_cast_if_matches(expr, INTEGER_PATTERN, "bigint")} IS NOT NULL
            THEN IF(try_cast({expr} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1}, 'int', 'bigint')
        WHEN {cast_value(expr, "double")} IS NOT NULL THEN 'double'
        WHEN {cast_value(expr, "boolean")} IS NOT NULL THEN 'boolean'
        WHEN {cast_value(expr, "date")} IS NOT NULL THEN 'date'
        WHEN {cast_value(expr, "timestamp")} IS NOT NULL THEN 'timestamp'
        ELSE 'string'
    END"""
