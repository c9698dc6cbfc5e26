"""Record validity and the enabled flag, as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.schemas import ESTAB_COLS, TAG_COLS


def all_present(cols: list[str]) -> Column:
    """True when none of ``cols`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def estab_valid() -> Column:
    """An establishment record is valid when every field of its schema is present."""
    return all_present(ESTAB_COLS)


def tag_valid() -> Column:
    """A tag record is valid when every field of its schema is present."""
    return all_present(TAG_COLS)


def enabled(col: str = "liberadoOperacao") -> Column:
    """Cleared to operate: only the value 1 counts (0, 2 and anything else do not)."""
    return F.col(col) == F.lit(1)


def missing_fields(cols: list[str]) -> Column:
    """Comma-separated names of the null fields among ``cols`` (empty when none)."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
