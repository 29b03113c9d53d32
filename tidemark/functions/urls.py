"""Normalised page paths of click URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_path(url: Column) -> Column:
    """Page path with case, surrounding blanks, query string and one trailing slash ignored.

    Steps: trim white space, drop everything from the first ``?``, lower-case with the
    default Unicode mapping, then remove one trailing ``/`` unless the path is just ``/``.
    Accents and other characters are kept.
    """
    trimmed = F.regexp_replace(url, r"^\s+|\s+$", "")
    no_query = F.regexp_replace(trimmed, r"(?s)\?.*$", "")
    lowered = F.lower(no_query)
    return F.regexp_replace(lowered, r"(?s)(.)/$", "$1")
