"""Surrogate keys."""

from pyspark.sql import Column, functions as F


def surrogate_key(col: Column | str) -> Column:
    """Lower-case hex MD5 of the value's text form (NULL stays NULL).

    Numbers hash their decimal text, so a key built from a source id is the
    same whichever engine or table produced it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(c.cast("string"))
