"""Strict parsing of ISO date strings as the feeds send them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` naming a real calendar day; anything else is NULL.

    The shape is checked first so that lenient parses (``20240115``,
    ``2024/01/15``, padded strings) are rejected, then ``try_to_date``
    rejects impossible days such as ``2023-02-30`` without failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
