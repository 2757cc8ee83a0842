"""Silver-layer cleaning: de-duplication and the desk-feed dialect mapping.

De-duplication keeps "the first row by some ordering" per key. It is written as
``groupBy(key).agg(min(struct(order..., payload...)))`` rather than a
``row_number`` window: the aggregate is partial on the map side, so each task
ships at most one row per key to the shuffle, and a key that holds a third of
all rows costs no more than any other key. Every payload column sits in the
struct after the ordering fields, so the winner is fully deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframes.functions.codes import commodity_code, strip_ws
from riskframes.functions.dates import strict_iso_date
from riskframes.functions.rounding import round_half_away
from riskframes.operators.series import with_price_per_tonne
from riskframes.operators.validate import CONTRACT_COLUMNS, PRICE_COLUMNS, check_contracts, check_fx, check_prices

PRICE_QUALITY = 0.95
FX_QUALITY = 0.98
CONTRACT_QUALITY = 0.95


def nulls_last(col: str) -> list[Column]:
    """Ordering fields that sort ``col`` ascending with NULLs after every value."""
    return [F.col(col).isNull(), F.col(col)]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], columns: list[str], pick=F.min) -> DataFrame:
    """One row per ``keys``: the row that is smallest (``pick=F.min``) or largest
    (``F.max``) by ``order``; ties fall through to the payload columns."""
    payload = [c for c in columns if c not in keys]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c) for c in payload]
    best = pick(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def clean_prices(quotes: DataFrame) -> DataFrame:
    """Valid quotes only, one per (commodity, price_date): the earliest arrival.

    Ties on ``ingestion_ts`` go to the smallest ``price_id``, then the smallest
    price, so a correction re-sent later never displaces the first copy.
    """
    valid = check_prices(quotes).filter("is_valid").select(*PRICE_COLUMNS)
    order = [F.col("ingestion_ts"), F.col("price_id"), F.col("price_usd")]
    return first_per_key(valid, ["commodity", "price_date"], order, PRICE_COLUMNS).select(
        *PRICE_COLUMNS, F.lit(PRICE_QUALITY).alias("quality_score")
    )


DEFAULT_SOURCE = "LME"


def source_price_differences(quotes: DataFrame, reference: str = DEFAULT_SOURCE) -> DataFrame:
    """On which days each source and the ``reference`` source quote a commodity, and how far their prices lie apart.

    Of a source's quotes for one day the earliest counts, at its price per tonne.
    A source is compared for the commodities that it quotes at all. First every
    day's quotes are reduced to one per source; the full join only meets those.
    """
    valid = with_price_per_tonne(check_prices(quotes).filter("is_valid")).select("commodity", "price_date", "source", "ingestion_ts", "price_id", "price_usd", "price_per_tonne")
    order = [F.col("ingestion_ts"), F.col("price_id"), F.col("price_usd")]
    first = first_per_key(valid, ["commodity", "price_date", "source"], order, ["commodity", "price_date", "source", "price_per_tonne"])
    others = first.where(F.col("source") != reference).withColumnRenamed("price_per_tonne", "source_price_usd")
    known = first.where(F.col("source") == reference).select("commodity", "price_date", F.col("price_per_tonne").alias("lme_price_usd"))
    asked = known.join(others.select("commodity", "source").distinct(), "commodity")
    lme, other = F.col("lme_price_usd"), F.col("source_price_usd")
    return asked.join(others, ["commodity", "source", "price_date"], "full").select(
        "commodity",
        "source",
        "price_date",
        F.when(lme.isNull(), "source").when(other.isNull(), "lme").otherwise("both").alias("quoted_by"),
        "lme_price_usd",
        "source_price_usd",
        (100 * (other - lme) / lme).alias("difference_pct"),
    )


FX_COLUMNS = ["currency", "price_date", "rate_to_usd", "bid", "ask", "source", "fx_id", "ingestion_ts"]


def clean_fx_rates(quotes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid FX quotes only, one per (currency, price_date): the earliest arrival.

    ``columns`` names those to read besides the ones that order the quotes; all by default.

    Ties go to the smallest ``fx_id``, then the smallest rate, then the row that
    states its bid, ask and source. Rates are USD per
    unit of currency as sent; no outlier rule is applied.
    """
    ordering = ["currency", "price_date", "rate_to_usd", "fx_id", "ingestion_ts"]
    columns = [c for c in FX_COLUMNS if columns is None or c in columns or c in ordering]
    valid = check_fx(quotes).filter("is_valid").select(*columns)
    rest = [field for c in columns if c not in ordering for field in nulls_last(c)]
    order = [F.col("ingestion_ts"), F.col("fx_id"), F.col("rate_to_usd"), *rest]
    return first_per_key(valid, ["currency", "price_date"], order, columns).select(
        *columns, F.lit(FX_QUALITY).alias("quality_score")
    )


def clean_contracts(contracts: DataFrame) -> DataFrame:
    """Valid contracts only, one row per ``contract_id``: the earliest-arrived valid version.

    Ties go to the smallest volume, then the smallest margin rate and strike
    (NULLs last). A contract with no valid version is absent.
    """
    valid = check_contracts(contracts).filter("is_valid").select(*CONTRACT_COLUMNS)
    order = [
        F.col("ingestion_ts"),
        F.col("notional_volume_tonnes"),
        *nulls_last("margin_pct"),
        *nulls_last("strike_price_usd"),
    ]
    return first_per_key(valid, ["contract_id"], order, CONTRACT_COLUMNS).select(*CONTRACT_COLUMNS)


def ingest_contracts(desk_trades: DataFrame) -> DataFrame:
    """Map the desk trade feed to canonical contract columns, row for row.

    The desk states margin in percent, so ``margin_rate = margin_pct / 100``
    always (the unit is never guessed from magnitude). The counterparty is the
    trimmed customer name; an invalid start date becomes NULL.
    """
    return desk_trades.select(
        "contract_id",
        commodity_code("commodity").alias("commodity"),
        F.col("quantity_mt"),
        F.col("contract_price").alias("strike_price_usd"),
        (F.col("margin_pct") / F.lit(100.0)).alias("margin_rate"),
        strip_ws("customer").alias("counterparty"),
        strict_iso_date("start_date").alias("contract_date"),
        F.lit("USD").alias("currency"),
        F.lit("forward").alias("contract_type"),
        "ingestion_ts",
    )


ENRICHED_COLUMNS = [
    "contract_id",
    "commodity",
    "quantity_mt",
    "contract_price",
    "margin_pct",
    "counterparty",
    "contract_date",
    "ingestion_ts",
    "notional_usd",
    "margin_usd",
    "quality_score",
]


def enrich_contracts(desk_trades: DataFrame) -> DataFrame:
    """Silver desk contracts: one row per ``contract_id`` with notional and margin amounts.

    The earliest-arrived version wins (ties: smallest quantity, then price,
    then margin percent, NULLs last). ``notional_usd`` is at the contract price
    and ``margin_usd`` applies the percent margin to the rounded notional.
    """
    normalised = desk_trades.select(
        "contract_id",
        commodity_code("commodity").alias("commodity"),
        "quantity_mt",
        "contract_price",
        "margin_pct",
        strip_ws("customer").alias("counterparty"),
        strict_iso_date("start_date").alias("contract_date"),
        "ingestion_ts",
        F.col("commodity").alias("raw_commodity"),
        F.col("customer").alias("raw_customer"),
        F.col("start_date").alias("raw_start_date"),
    )
    order = [
        F.col("ingestion_ts"),
        *nulls_last("quantity_mt"),
        *nulls_last("contract_price"),
        *nulls_last("margin_pct"),
    ]
    cols = ENRICHED_COLUMNS[:8] + ["raw_commodity", "raw_customer", "raw_start_date"]
    first = first_per_key(normalised, ["contract_id"], order, cols)
    notional = round_half_away(F.col("quantity_mt") * F.col("contract_price"), 2)
    return (
        first.withColumn("notional_usd", notional)
        .withColumn("margin_usd", round_half_away(F.col("notional_usd") * F.col("margin_pct") / F.lit(100.0), 2))
        .withColumn("quality_score", F.lit(CONTRACT_QUALITY))
        .select(*ENRICHED_COLUMNS)
    )


def stamp_silver(df: DataFrame) -> DataFrame:
    """Add the ``silver_ts`` audit time (the quality score is set by each cleaner)."""
    return df.withColumn("silver_ts", F.current_timestamp())


def latest_weights(weights: DataFrame) -> DataFrame:
    """Usable portfolio weights: one per (portfolio_id, commodity code).

    Rows whose commodity maps to no code or whose weight is NULL are left
    out; a restated weight (later ``updated_at``) replaces the earlier one,
    ties to the larger weight. Weights are not normalised. The result is
    hash-partitioned by ``portfolio_id`` (the de-duplication shuffle), which
    every later per-portfolio step reuses without another exchange.
    """
    # The weights table is small but every weight row fans out into one row per
    # trading day downstream, so partitions are sized for that output: an explicit
    # count is never coalesced by AQE on the strength of the small input.
    parts = int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = (
        weights.select("portfolio_id", commodity_code("commodity").alias("commodity"), "weight", "updated_at")
        .filter(F.col("commodity").isNotNull() & F.col("weight").isNotNull())
        .repartition(parts, "portfolio_id")
    )
    order = [F.col("updated_at"), F.col("weight")]
    return first_per_key(usable, ["portfolio_id", "commodity"], order, ["portfolio_id", "commodity", "weight"], pick=F.max)
