"""Column expressions for string normalisation, email validation and URL parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, column

# Matches a well-formed email address. Anchored with \z because $ would allow a trailing newline.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"


def label(text: ColumnOrName) -> Column:
    """Trim and lowercase text to normalise statuses and tags for comparison."""
    return F.lower(F.trim(text))


def labels(*col_names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies ``label`` to each column."""
    return {name: label(name) for name in col_names}


def is_email(text: ColumnOrName) -> Column:
    """Check whether the entire untrimmed string is a well-formed ASCII email address."""
    return column(text).rlike(EMAIL_PATTERN)


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host from a URL, or an empty string if it has none."""
    return F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1))


def url_page(url: ColumnOrName) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def search_term(query: ColumnOrName) -> Column:
    """Lowercase a search query and normalise its whitespace, so terms match regardless of case and spacing."""
    return label(F.regexp_replace(query, r"[ \t\r\n]+", " "))
