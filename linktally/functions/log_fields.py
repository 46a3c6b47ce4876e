"""Parse a log line into fields.

    240.1.2.3 HTTP:HDL "2014-03-04 04:45:49.375Z" 1 1 19ms 10.5555/abc "200/OK" "http://www.example.org/a"

Nearly every line has this layout: a quoted date and referrer, an optionally quoted status, and unquoted
tokens elsewhere. The fast path parses these lines by splitting on quotes and then on spaces, which is
several times faster than the full regex. All other lines fall back to the regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linktally.functions.reuse import built_once

# Log format: nine fields separated by single spaces, unquoted or double-quoted: [^"]{1,2}|[^"][^ ]*[^"]|"[^"]*"
# The equivalent regex below tries the same field boundaries in the same order, but each only once.
_FIELD_COUNT = 9
_FIELD_PATTERN = r'[^"]{1,2}|[^"][^ ](?: |[^ ]++(?: |(?<!")))|"[^"]*+"'
_LINE_PATTERN = "^" + " ".join([f"({_FIELD_PATTERN})"] * _FIELD_COUNT) + r"\z"
_QUOTE = '"'
_EXTRACTED_FIELDS = {1: "client", 3: "date_text", 7: "doi", 8: "status", 9: "referrer"}
FIELD_NAMES = tuple(_EXTRACTED_FIELDS.values())


def split_on_quotes(raw_line: str) -> Column:
    """Split the line on double quotes, so that every second element is a quoted value."""
    return F.split(raw_line, _QUOTE)


@built_once
def outline(pieces: str) -> Column:
    """Tokenize the output of `split_on_quotes`, using a quote character as a placeholder for each quoted value."""
    unquoted = (F.get(pieces, index) for index in (0, 2, 4, 6))
    return F.split(F.concat_ws(_QUOTE, *unquoted), " ")


@built_once
def kept_fields(raw_line: str, its_pieces: str, its_outline: str) -> Column:
    """Extract the `FIELD_NAMES` fields as an array of unquoted values. Only lines with nine fields yield values."""
    segments = F.col(its_pieces)
    tokens = F.col(its_outline)
    client, date, doi, status, referrer = (
        F.get(tokens, position - 1) for position in _EXTRACTED_FIELDS
    )
    n_quoted = F.when(status == _QUOTE, 3).otherwise(2)
    use_fast_path = (
        (F.size(tokens) == _FIELD_COUNT)
        & ~F.array_contains(tokens, "")
        & (date == _QUOTE)
        & (referrer == _QUOTE)
        & (F.size(segments) == 2 * n_quoted + 1)
    )
    status_text = F.when(status == _QUOTE, segments[3]).otherwise(status)
    fast_path_fields = F.array(
        client, segments[1], doi, status_text, F.element_at(segments, -2)
    )
    return F.when(use_fast_path, fast_path_fields).otherwise(
        _extract_fields_by_regex(raw_line)
    )


def _extract_fields_by_regex(raw_line: str) -> Column:
    """Extract all fields in one regex match by delimiting them with newlines, which cannot occur in a line.

    Unquoted fields may contain spaces, so consecutive spaces can be split in thousands of ways, causing heavy
    backtracking on lines without nine fields. A pre-check on `_compact_line` rejects those lines first.
    """
    replacement = "".join(f"\n${position}" for position in _EXTRACTED_FIELDS) + "\n"
    can_match = ~F.col(raw_line).contains("  ") | _compact_line(raw_line).rlike(
        _LINE_PATTERN
    )
    delimited = F.when(
        can_match, F.regexp_replace(raw_line, _LINE_PATTERN, replacement)
    )
    return F.slice(F.split(delimited, f"{_QUOTE}?\n{_QUOTE}?"), 2, len(FIELD_NAMES))


def _compact_line(raw_line: str) -> Column:
    """Return a shortened line that has nine fields if and only if the original does.

    Within a token, only the presence of a quote matters. A quote-free span with more spaces than nine unquoted
    fields can contain must be inside a quoted field, so it can be truncated.
    """
    shortened = F.regexp_replace(
        raw_line, r'(?<=[^ ])(?:(")[^ ]+|([^ "])[^ "]+)(?=[^ ])', "$1$2"
    )
    return F.regexp_replace(
        shortened, rf'((?: [^ "]*+){{{3 * _FIELD_COUNT}}})[^"]*+', "$1"
    )


def line_digest(raw_line: str = "raw_line") -> Column:
    """Return the line's SHA-256 hash as digest, so that lines can be compared without shuffling their text."""
    return F.unhex(F.sha2(raw_line, 256)).alias("digest")
