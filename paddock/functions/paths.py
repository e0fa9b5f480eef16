"""Path expressions: file-name tests and the segment-by-segment path order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(path: Column) -> Column:
    """The part of a '/'-separated path after its last '/'."""
    return F.element_at(F.split(path, "/"), -1)


def path_order(path: Column) -> Column:
    """A sort key that orders paths segment by segment, each segment by code point.

    'a/b.sarif' sorts before 'a.sarif' because 'a' is a prefix of 'a.sarif'; a plain string
    sort would put '.' (0x2E) before '/' (0x2F) and reverse them.
    """
    return F.split(path, "/")
