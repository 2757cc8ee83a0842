"""Row-level validation of raw feeds and computed results.

Each check is a column expression; a row's ``errors`` column is the ordered
list of the checks it fails, built with ``array_compact(array(when ...))`` so
validation is a single projection over the scan with no shuffle. Rows are
never dropped here: callers split on ``is_valid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframes.functions.codes import CONTRACT_TYPES, CURRENCIES, commodity_code, currency_code, strip_ws
from riskframes.functions.dates import strict_iso_date


def _errors(*checks: tuple[Column, str]) -> Column:
    """Ordered list of the error codes whose condition holds."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))


def _is_positive(col: Column) -> Column:
    """True for a non-null, non-NaN value above zero (Spark orders NaN above all numbers)."""
    return col.isNotNull() & ~F.isnan(col) & (col > 0)


def check_prices(quotes: DataFrame) -> DataFrame:
    """Normalise raw price quotes and attach their errors, keeping every input column.

    ``commodity`` becomes the code (or NULL), ``price_date`` the parsed date
    (or NULL), ``unit`` defaults to ``USD/t`` and ``source`` to ``LME``.
    """
    code = commodity_code("commodity")
    parsed = strict_iso_date("price_date")
    price = F.col("price_usd")
    errors = _errors(
        (F.col("commodity").isNull(), "missing_commodity"),
        (F.col("commodity").isNotNull() & code.isNull(), "unknown_commodity"),
        (F.col("price_date").isNull(), "missing_date"),
        (F.col("price_date").isNotNull() & parsed.isNull(), "invalid_date"),
        (price.isNull(), "missing_price"),
        (price.isNotNull() & ~_is_positive(price), "non_positive_price"),
    )
    return (
        quotes.withColumn("errors", errors)
        .withColumn("commodity", code)
        .withColumn("price_date", parsed)
        .withColumn("unit", F.coalesce(F.col("unit"), F.lit("USD/t")))
        .withColumn("source", F.coalesce(F.col("source"), F.lit("LME")))
        .withColumn("is_valid", F.size("errors") == 0)
    )


PRICE_COLUMNS = ["price_id", "commodity", "price_date", "price_usd", "unit", "source", "ingestion_ts"]


def validate_prices(quotes: DataFrame) -> DataFrame:
    """Every raw quote, normalised, with its ``errors`` and ``is_valid`` flag."""
    return check_prices(quotes).select(*PRICE_COLUMNS, "errors", "is_valid")


def check_fx(quotes: DataFrame) -> DataFrame:
    """Normalise raw FX quotes and attach their errors, keeping every input column."""
    ccy = currency_code("currency")
    parsed = strict_iso_date("price_date")
    errors = _errors(
        (ccy.isNull() | ~ccy.isin(*CURRENCIES), "unknown_currency"),
        (parsed.isNull(), "invalid_date"),
        (~_is_positive(F.col("rate_to_usd")), "non_positive_rate"),
    )
    return (
        quotes.withColumn("errors", errors)
        .withColumn("currency", ccy)
        .withColumn("price_date", parsed)
        .withColumn("is_valid", F.size("errors") == 0)
    )


CONTRACT_COLUMNS = [
    "contract_id",
    "contract_type",
    "commodity",
    "notional_volume_tonnes",
    "strike_price_usd",
    "current_price_usd",
    "contract_date",
    "maturity_date",
    "counterparty",
    "currency",
    "fx_rate",
    "margin_pct",
    "status",
    "portfolio_id",
    "ingestion_ts",
]


def check_contracts(contracts: DataFrame) -> DataFrame:
    """Normalise raw contracts and attach their errors, keeping every input column.

    Type and status are trimmed and lower-cased, currency trimmed and
    upper-cased (NULL means USD), ``fx_rate`` defaults to 1.0, status to
    ``active``; the counterparty is trimmed with case and accents kept.
    """
    ctype = F.lower(strip_ws("contract_type"))
    code = commodity_code("commodity")
    ccy = F.coalesce(currency_code("currency"), F.lit("USD"))
    cpty = strip_ws("counterparty")
    errors = _errors(
        (ctype.isNull() | ~ctype.isin(*CONTRACT_TYPES), "unknown_contract_type"),
        (code.isNull(), "unknown_commodity"),
        (~_is_positive(F.col("notional_volume_tonnes")), "non_positive_volume"),
        (F.col("contract_date").isNull(), "missing_contract_date"),
        (F.col("maturity_date").isNull(), "missing_maturity_date"),
        (cpty.isNull() | (cpty == ""), "missing_counterparty"),
        (~ccy.isin(*CURRENCIES), "unknown_currency"),
    )
    return (
        contracts.withColumn("errors", errors)
        .withColumn("contract_type", ctype)
        .withColumn("commodity", code)
        .withColumn("currency", ccy)
        .withColumn("counterparty", cpty)
        .withColumn("fx_rate", F.coalesce(F.col("fx_rate"), F.lit(1.0)))
        .withColumn("status", F.coalesce(F.lower(strip_ws("status")), F.lit("active")))
        .withColumn("is_valid", F.size("errors") == 0)
    )


def validate_contracts(contracts: DataFrame) -> DataFrame:
    """Every raw contract, normalised, with its ``errors`` and ``is_valid`` flag."""
    return check_contracts(contracts).select(*CONTRACT_COLUMNS, "errors", "is_valid")


def rejected(validated: DataFrame) -> DataFrame:
    """Rows that failed validation, for the quarantine table."""
    return validated.filter(~F.col("is_valid"))


PRICE_ERRORS = ["missing_commodity", "unknown_commodity", "missing_date", "invalid_date", "missing_price", "non_positive_price"]
CONTRACT_ERRORS = [
    "unknown_contract_type",
    "unknown_commodity",
    "non_positive_volume",
    "missing_contract_date",
    "missing_maturity_date",
    "missing_counterparty",
    "unknown_currency",
]


def quarantine_summary(validated_prices: DataFrame, validated_contracts: DataFrame) -> DataFrame:
    """Rejected-row counts by table, error and source.

    Prices are broken down by their (defaulted) source, contracts have a NULL
    source. ``total_rows`` counts every row of that table and source, so the
    rejection rate is ``rejected_rows / total_rows``. The error vocabulary is
    fixed, so each table is one grouped aggregate (partial on the map side)
    counting every error code at once; the counts are then unpivoted and
    errors that never occur are dropped. No join is needed.
    """

    def summarise(df: DataFrame, table: str, source: Column, codes: list[str]) -> DataFrame:
        counts = df.groupBy(source.alias("source")).agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count_if(F.array_contains("errors", F.lit(code))).alias(f"_n{i}") for i, code in enumerate(codes)],
        )
        pairs = F.array(*[F.struct(F.lit(code).alias("error"), F.col(f"_n{i}").alias("n")) for i, code in enumerate(codes)])
        return (
            counts.select("source", "total_rows", F.explode(pairs).alias("p"))
            .filter(F.col("p.n") > 0)
            .select(
                F.lit(table).alias("table_name"),
                F.col("p.error").alias("error"),
                "source",
                F.col("p.n").alias("rejected_rows"),
                "total_rows",
            )
        )

    prices = summarise(validated_prices, "commodity_quotes", F.col("source"), PRICE_ERRORS)
    contracts = summarise(validated_contracts, "contracts", F.lit(None).cast("string"), CONTRACT_ERRORS)
    return prices.unionByName(contracts)


RESULT_RULES = ["exposure_in_range", "margin_present", "confidence_in_range", "volatility_non_negative"]


def check_results(margins: DataFrame, var_results: DataFrame, risk_metrics: DataFrame) -> DataFrame:
    """Range checks on computed results: one row per rule and result that it applies to.

    ``(rule, row_key, values, passed)``, with the values looked at as JSON. A NULL
    where a value is required counts as a failure.
    """
    exposure = F.col("exposure_contribution_pct")
    exposure_ok = F.coalesce(exposure.between(0, 100), F.lit(False))
    money = ["notional_usd", "mark_to_market_usd", "unrealized_pnl_usd", "margin_required_usd"]
    present_ok = F.lit(True)
    for name in money:
        present_ok = present_ok & F.col(name).isNotNull()
    conf = F.col("confidence_level")
    conf_ok = F.coalesce((conf > 0.5) & (conf <= 1.0), F.lit(False))
    vol = F.col("daily_volatility")

    def rule(df: DataFrame, name: str, ok: Column, key: Column, cols: list[str], scope: Column | None = None) -> DataFrame:
        scoped = df if scope is None else df.filter(scope)
        return scoped.select(
            F.lit(name).alias("rule"),
            key.cast("string").alias("row_key"),
            F.to_json(F.struct(*cols)).alias("values"),
            ok.alias("passed"),
        )

    return (
        rule(margins, "exposure_in_range", exposure_ok, F.col("contract_id"), ["exposure_contribution_pct"])
        .unionByName(rule(margins, "margin_present", present_ok, F.col("contract_id"), money))
        .unionByName(
            rule(
                var_results,
                "confidence_in_range",
                conf_ok,
                F.concat_ws("|", F.col("portfolio_id"), F.col("method")),
                ["confidence_level"],
            )
        )
        .unionByName(
            rule(
                risk_metrics,
                "volatility_non_negative",
                vol >= 0,
                F.col("commodity"),
                ["daily_volatility"],
                scope=vol.isNotNull(),
            )
        )
    )


def check_summary(checks: DataFrame) -> DataFrame:
    """One row per rule: how many rows it checked, and how many broke it."""
    counts = checks.groupBy("rule").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(~F.col("passed")).alias("failed_rows"),
    )
    # Every rule reports, even one that had no rows to look at.
    rules = checks.sparkSession.createDataFrame([(r,) for r in RESULT_RULES], "rule string")
    return rules.join(counts, on="rule", how="left").select(
        "rule",
        F.coalesce("checked_rows", F.lit(0)).alias("checked_rows"),
        F.coalesce("failed_rows", F.lit(0)).alias("failed_rows"),
    )


def broken_checks(checks: DataFrame) -> DataFrame:
    """The results that broke a rule, for the quarantine table."""
    return checks.filter(~F.col("passed")).drop("passed")
