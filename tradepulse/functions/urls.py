"""URL rules of the clickstream model, as Spark column expressions.

A URL is normalised by adding a default scheme, then split at every '/' with empty pieces
kept. Piece 3 is the host, pieces 4 and 5 are the first two path levels. The site label is
the host's 2nd and 3rd '.'-separated labels. Nothing is trimmed, lower-cased or decoded, so
a port, query or fragment stays attached to its piece.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme added to URLs that do not already contain a scheme separator.
DEFAULT_SCHEME = "https://"
SCHEME_SEPARATOR = "://"
# Path marker of a trade search page, matched case-sensitively anywhere in the URL.
SEARCH_MARKER = "/find/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cleansed_url(url: Column | str, default_scheme: str = DEFAULT_SCHEME) -> Column:
    """url when it contains '://', else the default scheme followed by url (null stays null)."""
    u = _col(url)
    return F.when(u.contains(SCHEME_SEPARATOR), u).otherwise(F.concat(F.lit(default_scheme), u))


def url_pieces(cleansed: Column | str) -> Column:
    """The '/'-separated pieces of a cleansed URL, empty pieces kept."""
    return F.split(_col(cleansed), "/", -1)


def url_piece(cleansed: Column | str, position: int) -> Column:
    """Piece `position` (counted from 1) of a cleansed URL, null when absent."""
    return F.get(url_pieces(cleansed), position - 1)


def site_label(host: Column | str) -> Column:
    """The host's 2nd and 3rd '.'-separated labels joined by '.'; null if either is missing.

    Positional, not a registrable domain: 'www.example.com.au' gives 'example.com',
    'example.com.au' gives 'com.au' and 'example.org' gives null.
    """
    labels = F.split(_col(host), r"\.", -1)
    return F.concat(F.get(labels, 1), F.lit("."), F.get(labels, 2))


def is_search(cleansed: Column | str, marker: str = SEARCH_MARKER) -> Column:
    """True when the cleansed URL contains the search marker; null URLs give false."""
    return F.coalesce(_col(cleansed).contains(marker), F.lit(False))


def url_level_columns(url: Column | str, default_scheme: str = DEFAULT_SCHEME) -> dict[str, Column]:
    """cleansed_url, host, url_level1, url_level2 and url_level3 of a raw URL column."""
    cleansed = cleansed_url(url, default_scheme)
    pieces = url_pieces(cleansed)
    host = F.get(pieces, 2)
    return {
        "cleansed_url": cleansed,
        "host": host,
        "url_level1": site_label(host),
        "url_level2": F.get(pieces, 3),
        "url_level3": F.get(pieces, 4),
    }
