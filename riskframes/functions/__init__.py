"""Column-level helpers: rounding, code lookups, strict parsing and constants.

Everything here returns Spark ``Column`` expressions built from
``pyspark.sql.functions`` so that callers stay inside whole-stage codegen.
"""

from riskframes.functions.codes import (
    COMMODITY_CODES,
    CONTRACT_TYPES,
    CURRENCIES,
    MARGIN_SCHEDULE,
    commodity_code,
    currency_code,
    margin_schedule_df,
    strip_ws,
)
from riskframes.functions.dates import strict_iso_date
from riskframes.functions.normal import normal_constants
from riskframes.functions.rounding import round_half_away

__all__ = [
    "COMMODITY_CODES",
    "CONTRACT_TYPES",
    "CURRENCIES",
    "MARGIN_SCHEDULE",
    "commodity_code",
    "currency_code",
    "margin_schedule_df",
    "normal_constants",
    "round_half_away",
    "strict_iso_date",
    "strip_ws",
]
