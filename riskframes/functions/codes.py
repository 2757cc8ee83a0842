"""Fixed domains: commodity codes, currencies, contract types, margin rates.

The domains are tiny and fixed, so lookups are plain ``CASE``/``IN``
expressions evaluated inside the scan's codegen stage rather than joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Commodity codes in their canonical order, with the full names the desk feed uses.
COMMODITY_CODES = ["Ni", "Co", "Li", "MHP", "Cu", "Fe"]
COMMODITY_NAMES = ["Nickel", "Cobalt", "Lithium Carbonate", "MHP", "Copper", "Iron Ore"]

# Currencies a contract may be settled in (USD first).
CURRENCIES = ["USD", "AUD", "CAD", "CNY", "EUR", "JPY", "GBP", "ZAR", "CHF", "BRL"]

# Contract types the book recognises.
CONTRACT_TYPES = ["physical", "forward", "future", "swap", "option"]

# Default margin schedule per commodity: (base initial-margin rate, volatility buffer rate).
MARGIN_SCHEDULE = {
    "Ni": (0.12, 0.05),
    "Co": (0.15, 0.08),
    "Li": (0.18, 0.12),
    "MHP": (0.14, 0.07),
    "Cu": (0.08, 0.04),
    "Fe": (0.10, 0.03),
}
# Rates for a commodity outside the schedule.
DEFAULT_BASE_RATE = 0.10
DEFAULT_BUFFER_RATE = 0.05


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included.

    Spark's ``trim`` only strips the space character; feeds pad with tabs too.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Space, tab, newline, vertical tab, form feed, carriage return: the white-space class of \s.
    return F.btrim(c, F.lit(" \t\n\u000b\f\r"))


def commodity_code(col: Column | str) -> Column:
    """Map a raw commodity label to its code, or NULL when it names none.

    Matching ignores case and surrounding white space and accepts either the
    code or the full name.
    """
    key = F.lower(strip_ws(col))
    pairs = []
    for code, name in zip(COMMODITY_CODES, COMMODITY_NAMES):
        for label in dict.fromkeys([code.lower(), name.lower()]):
            pairs += [F.lit(label), F.lit(code)]
    # One normalisation and one lookup in a literal map per row.
    return F.create_map(*pairs)[key]


def currency_code(col: Column | str) -> Column:
    """Trim and upper-case a currency label (NULL stays NULL)."""
    return F.upper(strip_ws(col))


def margin_schedule_df(spark: SparkSession) -> DataFrame:
    """The margin schedule as a six-row table ``(commodity, base_rate, buffer_rate)``."""
    rows = [(code, base, buf) for code, (base, buf) in MARGIN_SCHEDULE.items()]
    return spark.createDataFrame(rows, "commodity string, base_rate double, buffer_rate double")


def schedule_rates(
    commodity: Column | str,
    schedule: dict[str, tuple[float, float]] | None = None,
    default: tuple[float, float] = (DEFAULT_BASE_RATE, DEFAULT_BUFFER_RATE),
) -> tuple[Column, Column]:
    """Base and buffer rate of a margin schedule for a commodity code column.

    ``schedule`` maps a code to ``(base_rate, buffer_rate)`` (default: the desk
    schedule); codes outside it get ``default``. A schedule is a handful of
    entries, so it is inlined as ``CASE`` expressions: no join, no shuffle, no
    broadcast.
    """
    c = F.col(commodity) if isinstance(commodity, str) else commodity
    base = None
    buf = None
    for code, (b, v) in (schedule or MARGIN_SCHEDULE).items():
        cond = c == F.lit(code)
        base = F.when(cond, F.lit(b)) if base is None else base.when(cond, F.lit(b))
        buf = F.when(cond, F.lit(v)) if buf is None else buf.when(cond, F.lit(v))
    return base.otherwise(F.lit(default[0])), buf.otherwise(F.lit(default[1]))
