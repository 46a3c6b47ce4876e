"""DOI parsing and normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_PREFIX = "invalid"

# Characters of the surrounding sentence that get copied along with a DOI.
_TRAILING_PUNCTUATION = ".,;) "


def publisher_prefix(doi: str = "doi") -> Column:
    """Extract the registrant prefix before the slash, such as 10.5555, or return "invalid" if there is none."""
    return F.coalesce(
        F.nullif(F.regexp_extract(doi, r"^(10\.[0-9.]+)/", 1), F.lit("")),
        F.lit(INVALID_PREFIX),
    )


def normalize_doi(doi: str = "doi") -> Column:
    """Trim spaces, lowercase ASCII letters, strip a leading "doi:" and decode percent-encoded slashes."""
    lowercased = F.translate(F.trim(doi), ascii_uppercase, ascii_lowercase)
    return F.replace(
        F.regexp_replace(lowercased, "^doi:", ""), F.lit("%2f"), F.lit("/")
    )


def strip_trailing_punctuation(doi: str = "doi") -> Column:
    """Strip trailing sentence punctuation that was copied along with the DOI."""
    return F.rtrim(doi, F.lit(_TRAILING_PUNCTUATION))
