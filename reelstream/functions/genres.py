"""Genre strings to genre sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRES = "(no genres listed)"


def genre_set(genres_text: Column | str) -> Column:
    """Split a pipe-separated genre string into a set.

    Empty pieces are dropped, repeats removed and the result sorted by code
    point; '(no genres listed)' is kept as an ordinary one-element set and a
    null string gives an empty array.
    """
    c = F.col(genres_text) if isinstance(genres_text, str) else genres_text
    pieces = F.filter(F.split(F.coalesce(c, F.lit("")), r"\|"), lambda g: g != F.lit(""))
    return F.array_sort(F.array_distinct(pieces))
