"""Serialize mixed-type JSON arrays, which `to_json` alone cannot write, and build regexes to validate them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = r"[ \t]*+"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
COUNT_PATTERN = r"(?:0|[1-9]\d{0,17})"


def json_strings(*values: Column | str) -> Column:
    """Serialize the values as comma-separated JSON strings."""
    return F.btrim(F.to_json(F.array(*values)), F.lit("[]"))


def json_array(*elements: Column) -> Column:
    """Build a JSON array from columns that each hold a serialized JSON value or an array of such values."""
    return F.concat(F.lit("["), F.concat_ws(",", *elements), F.lit("]"))


def array_pattern(*elements: str) -> str:
    """Build a regex for a JSON array with exactly one element per given pattern, in order."""
    return rf"\[{_WHITESPACE}{f'{_WHITESPACE},{_WHITESPACE}'.join(elements)}{_WHITESPACE}\]"


def list_pattern(element: str) -> str:
    """Build a regex for a JSON array with zero or more elements matching the given pattern."""
    return array_pattern(f"(?:{element}(?:{_WHITESPACE},{_WHITESPACE}{element})*+)?")


def matches_json_pattern(line: str, pattern: str) -> Column:
    """Check whether the entire line is a single JSON value matching `pattern`."""
    return F.rlike(line, F.lit(rf"^{_WHITESPACE}{pattern}{_WHITESPACE}\z"))
