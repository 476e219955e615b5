"""Person-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first, last) -> Column:
    """``first || ' ' || last``: NULL when either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def name_part(name, n: int) -> Column:
    """The n-th piece of ``name`` split at each single space; '' if absent.

    ``'Ann Marie Lee'`` gives ``Ann`` and ``Marie``; ``'Solo'`` gives ``Solo``
    and ``''``; a double space yields an empty piece.
    """
    name = F.col(name) if isinstance(name, str) else name
    return F.split_part(name, F.lit(" "), F.lit(n))
