"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` holds the raw feeds as ``<feed>.parquet``. Jobs that publish a
table write it under the lake folder (see :mod:`riskframes.session`) and
return a scan of what was written, which also cuts the lineage for anything
computed after it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframes.operators import changes, clean, exposure, fx, life, margin, model, portfolio, ranking, series, validate, var
from riskframes.operators.upsert import ContractTable
from riskframes.plans import layers
from riskframes.plans.context import RiskContext, RiskParams
from riskframes.sources.feeds import feed_pattern


def _ctx(spark: SparkSession, data_dir: str, params: RiskParams | None = None) -> RiskContext:
    return RiskContext(spark, data_dir, params or RiskParams())


# ----------------------------------------------------------------- validation and cleaning


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw quote with defaults and errors; rejected quotes go to quarantine."""
    ctx = _ctx(spark, data_dir)
    checked = ctx.lake.write(validate.validate_prices(ctx.feed("commodity_quotes")), "validated/commodity_quotes")
    ctx.lake.write(validate.rejected(checked), "quarantine/commodity_quotes")
    return checked


def validate_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw contract with defaults and errors; rejected contracts go to quarantine."""
    ctx = _ctx(spark, data_dir)
    checked = ctx.lake.write(validate.validate_contracts(ctx.feed("contracts")), "validated/contracts")
    ctx.lake.write(validate.rejected(checked), "quarantine/contracts")
    return checked


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows by table, error and source."""
    ctx = _ctx(spark, data_dir)
    return validate.quarantine_summary(
        validate.validate_prices(ctx.feed("commodity_quotes")), validate.validate_contracts(ctx.feed("contracts"))
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return layers.publish_silver(ctx, "prices_cleaned", ctx.prices)


def clean_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return layers.publish_silver(ctx, "fx_rates", clean.clean_fx_rates(ctx.feed("fx_quotes")))


def clean_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return ctx.lake.write(ctx.book, "silver/contracts")


def enrich_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return layers.publish_silver(ctx, "contracts_cleaned", ctx.enriched)


def ingest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Desk trades mapped to canonical contract columns, every row kept."""
    ctx = _ctx(spark, data_dir)
    return ctx.lake.write(clean.ingest_contracts(ctx.feed("desk_trades")), "bronze/desk_contracts_canonical")


def contract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every pending refresh of the contract feed into the contract table."""
    ctx = _ctx(spark, data_dir)
    checked = validate.check_contracts(ctx.feed("contracts"))
    table = ContractTable(spark, ctx.lake.path("tables/contracts_current"))
    table.merge_batches(checked)
    return table.read()


# ----------------------------------------------------------------- series


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return ctx.lake.write(ctx.returns, "gold/price_returns")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return ctx.lake.write(ctx.volatility, "gold/price_volatility")


def commodity_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.volatility(_ctx(spark, data_dir).returns)


def calendar_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.calendar_volatility(_ctx(spark, data_dir).returns)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.max_drawdown(_ctx(spark, data_dir).prices)


def volatility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.volatility_summary(_ctx(spark, data_dir).returns)


def price_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What prices per kilogram do to each commodity's figures; the prices concerned go to an audit table."""
    ctx = _ctx(spark, data_dir)
    prices = series.with_price_per_tonne(ctx.prices)
    ctx.lake.write(prices.where("is_per_kg"), "audit/prices_per_kg")
    return series.price_unit_audit(prices)


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_completeness(_ctx(spark, data_dir).prices)


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    return series.risk_metrics(ctx.returns, p.calculation_date, p.risk_window_days)


def source_price_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote source beside LME: on which days each quotes, and how far apart."""
    return clean.source_price_differences(_ctx(spark, data_dir).feed("commodity_quotes"))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).snapshot


# ----------------------------------------------------------------- per-commodity VaR and contract risk


def commodity_var(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return ctx.lake.write(var.commodity_var(ctx.volatility), "gold/value_at_risk")


def contract_worst_case(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return var.contract_worst_case(ctx.book, var.commodity_var(ctx.volatility))


def gold_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold layer: price volatility, per-commodity VaR and desk contract risk, each published."""
    ctx = _ctx(spark, data_dir)
    vol = ctx.lake.write(ctx.volatility, "gold/price_volatility")
    cvar = ctx.lake.write(var.commodity_var(vol), "gold/value_at_risk")
    return ctx.lake.write(var.contract_risk(ctx.enriched, cvar), "gold/contract_risk")


def contracts_by_worst_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every desk contract with its worst case and risk level, largest first (the flagship report)."""
    ctx = _ctx(spark, data_dir)
    risk = var.contract_risk(ctx.enriched, var.commodity_var(ctx.volatility))
    return risk.select("contract_id", "commodity", "notional_usd", "worst_case_usd", "risk_level").orderBy(
        F.col("worst_case_usd").desc_nulls_last(), "contract_id"
    )


def var_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return (
        var.commodity_var(ctx.volatility)
        .select("commodity", "avg_price", "var_95_pct", "cvar_99_pct")
        .orderBy(F.col("var_95_pct").desc_nulls_last(), "commodity")
    )


def book_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.book_by_commodity(_ctx(spark, data_dir).enriched)


# ----------------------------------------------------------------- portfolios


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_returns(_ctx(spark, data_dir).panel)


def portfolio_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility and largest drawdown of every portfolio."""
    return series.portfolio_swings(_ctx(spark, data_dir).panel)


def horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    summed = portfolio.return_panel(ctx.weights, ctx.returns, horizon=ctx.params.horizon_returns_days)
    return portfolio.horizon_returns(summed, 1)


def return_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return portfolio.return_covariance(ctx.weights, ctx.panel)


def parametric_var(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    return var.parametric_var(ctx.weights, ctx.panel, p.confidence, p.horizon, p.portfolio_value, p.calculation_date)


def component_var(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    return var.component_var(ctx.weights, ctx.panel, p.confidence, p.horizon, p.portfolio_value)


def historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    hz = portfolio.horizon_returns(ctx.panel, p.horizon)
    return var.historical_var(ctx.weights, hz, p.confidence, p.horizon, p.portfolio_value, p.calculation_date)


def _var_results(ctx: RiskContext) -> DataFrame:
    p = ctx.params
    return var.all_var_results(ctx.weights, ctx.returns, p.confidence, p.horizon, p.portfolio_value, p.calculation_date)


def portfolio_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both VaR methods for every portfolio, stored by calculation date (that date replaced only)."""
    return layers.store_var_results(_ctx(spark, data_dir))


def var_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return var.var_summary(_var_results(ctx), calculation_date=ctx.params.calculation_date)


def trailing_var(spark: SparkSession, data_dir: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Trailing-window VaR, stored by calculation date.

    Computes every date, or only those from ``first`` to ``last`` (default: the
    same day) with the returns that their windows need. Stored rows of other
    dates stay.
    """
    return layers.store_trailing_var(_ctx(spark, data_dir), (first, last or first) if first else None)


def var_breach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of every stored VaR result; the history is computed first if there is none."""
    ctx = _ctx(spark, data_dir)
    return var.var_breach_history(layers.var_history(ctx), ctx.params.confidence)


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    return var.var_backtest(ctx.weights, ctx.returns, p.parametric_window, p.confidence, p.portfolio_value)


def var_by_portfolio_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """How VaR falls with the number of commodities that a portfolio weights."""
    ctx = _ctx(spark, data_dir)
    return var.var_by_portfolio_size(_var_results(ctx), ctx.weights)


def book_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """VaR of every contract book from the positions that it holds at the calculation date."""
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    held = margin.live_notionals(ctx.book, ctx.snapshot, p.calculation_date)
    positions = ctx.lake.write(var.book_positions(held), "gold/book_positions")
    return var.book_var(positions, ctx.returns, p.confidence, p.horizon, p.calculation_date)


def equal_weight_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """VaR of every portfolio at equal weights and at its own."""
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    return var.equal_weight_var(ctx.feed("portfolio_weights"), ctx.returns, _var_results(ctx), p.confidence, p.horizon, p.portfolio_value, p.calculation_date)


def portfolio_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return series.portfolio_risk_metrics(ctx.panel, ctx.params.calculation_date, ctx.params.risk_window_days)


def approx_historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return var.approx_historical_var(ctx.panel, ctx.params.confidence, ctx.params.portfolio_value)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return var.approx_return_quantiles(_ctx(spark, data_dir).returns)


# ----------------------------------------------------------------- margin


def _impacts(ctx: RiskContext, keep: list[str] | None = None) -> DataFrame:
    return margin.margin_impacts(ctx.book, ctx.snapshot, ctx.params.as_of, keep=keep)


def contract_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin impacts of the clean book at the as-of date, stored by calculation date."""
    return layers.store_margins(_ctx(spark, data_dir)).select(*margin.IMPACT_COLUMNS).orderBy(F.col("notional_usd").desc(), "contract_id")


def margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return margin.margin_summary(_impacts(_ctx(spark, data_dir)))


def margin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end margin impacts; only the recomputed dates of the stored table are replaced."""
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    hist = margin.margin_history(ctx.book, ctx.prices, ctx.fx_rates, p.history_first, p.history_last)
    stored = ctx.lake.write(hist.withColumn("scope", F.lit("live")), layers.MARGINS, partition_by=["scope", "calculation_date"], gather=True)
    return stored.select(*margin.IMPACT_COLUMNS[:11])


def pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each book's P&L from month to month: prices, FX rates, new and matured contracts."""
    ctx = _ctx(spark, data_dir)
    return changes.pnl_attribution(ctx.book, ctx.prices, ctx.fx_rates, ctx.params.history_first, ctx.params.history_last)


def margin_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late contracts and quotes have changed each book's month-end margin since that day."""
    ctx = _ctx(spark, data_dir)
    return changes.margin_restatements(ctx.book, ctx.prices, ctx.fx_rates, ctx.params.history_first, ctx.params.history_last)


def first_margin_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each contract, the first day on which its loss would have triggered a margin call."""
    ctx = _ctx(spark, data_dir)
    rated = fx.normalize_fx(ctx.book, ctx.fx_rates, keep=["commodity", "maturity_date", "notional_volume_tonnes", "strike_price_usd", "margin_pct"])
    return life.first_margin_calls(rated, ctx.prices, ctx.params.as_of)


def margin_rate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each commodity fell by more than its margin rate covers."""
    ctx = _ctx(spark, data_dir)
    return margin.margin_rate_backtest(series.with_price_per_tonne(ctx.prices), confidence=ctx.params.confidence)


def margin_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L, margin and margin calls of every book after a fall or rise of all commodity prices."""
    ctx = _ctx(spark, data_dir)
    return margin.margin_stress(ctx.book, ctx.snapshot, ctx.params.as_of)


def margin_call_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counterparty: month-ends with margin calls, first and last call, worst called P&L."""
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    hist = margin.margin_history(ctx.book, ctx.prices, ctx.fx_rates, p.history_first, p.history_last, keep=["counterparty"])
    return margin.margin_call_history(hist)


def top_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return margin.top_contracts(_impacts(ctx), ctx.params.top_k, calculation_date=ctx.params.as_of)


def contract_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each contract stands in the whole book by notional."""
    ctx = _ctx(spark, data_dir)
    impacts = layers.store_margins(ctx)
    ranges = ctx.lake.write(ranking.value_ranges(impacts, "notional_usd"), "gold/notional_ranges")
    return ranking.contract_percentiles(impacts, ranges)


def margin_call_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    impacts = _impacts(ctx, keep=["counterparty", "maturity_date"])
    return margin.margin_call_alerts(impacts, calculation_date=ctx.params.as_of)


def pnl_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return margin.pnl_by_commodity(_impacts(ctx), calculation_date=ctx.params.as_of)


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    out = exposure.exposure_summary(_impacts(ctx, keep=["currency", "counterparty"]))
    return ctx.lake.write(out, "gold/exposure_summary")


def counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.counterparty_exposure(_impacts(_ctx(spark, data_dir), keep=["counterparty"]))


def counterparty_margin_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.counterparty_margin_calls(_impacts(_ctx(spark, data_dir), keep=["counterparty"]))


def counterparty_peak_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest notional that each counterparty has live at one time, and when."""
    return life.counterparty_peak_exposure(_impacts(_ctx(spark, data_dir), keep=["counterparty", "contract_date", "maturity_date"]))


def counterparties_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts and different counterparties of every range of months, from stored monthly summaries."""
    ctx = _ctx(spark, data_dir)
    monthly = ctx.lake.write(exposure.monthly_counterparties(ctx.book), "gold/monthly_counterparties", partition_by=["month"], gather=True)
    return exposure.counterparties_by_period(monthly, ctx.params.first_month, ctx.params.last_month)


def approx_counterparty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.approx_counterparty_counts(_ctx(spark, data_dir).book)


# ----------------------------------------------------------------- FX


def normalize_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return fx.normalize_fx(ctx.book, ctx.fx_rates)


def contract_exposure_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notional and P&L by contract currency, each contract at the FX rate of its own date."""
    ctx = _ctx(spark, data_dir)
    rated = fx.normalize_fx(ctx.book, ctx.fx_rates, keep=["commodity", "notional_volume_tonnes", "strike_price_usd"])
    priced = margin.attach_market_data(rated, ctx.snapshot, ctx.params.as_of).withColumn("_fxv", F.coalesce("rate_to_usd", F.lit(1.0)))
    return exposure.exposure_by_currency(margin.mark_to_market(priced))


def fx_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return fx.fx_daily_fill(ctx.fx_rates, ctx.params.as_of)


def fx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return fx.fx_summary(ctx.fx_rates, ctx.params.as_of, ctx.params.fx_lookback_days)


# ----------------------------------------------------------------- margin regression


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.split_train_test(_ctx(spark, data_dir).enriched)


def fit_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    split = ctx.lake.write(model.split_train_test(ctx.enriched), "model/margin_split")
    fitted = model.fit_margin_model(split)
    fitted.write().save(ctx.lake.new_run("model/margin_model"))
    return model.model_coefficients(fitted, split)


def margin_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and score the margin model; record parameters and scores in one row."""
    ctx = _ctx(spark, data_dir)
    return layers.model_stage(ctx, ctx.enriched)["margin_model_runs"]


def score_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of a newly trained margin model, recorded with its run."""
    ctx = _ctx(spark, data_dir)
    return model.score_predictions(layers.model_stage(ctx, ctx.enriched)["margin_predictions"])


def predict_missing_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins of the contracts that state none, by the model fitted on all desk contracts."""
    ctx = _ctx(spark, data_dir)
    fitted = model.fit_margin_model(model.split_train_test(ctx.enriched, test_percent=0))
    return model.predict_missing_margins(fitted, ctx.book, ctx.snapshot)


def margin_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin model after each month's new contracts, tested on the next month.

    Sums of months stored by earlier runs are used as they are. Only the last
    stored month, which may have been incomplete, and later ones are summed up.
    """
    ctx = _ctx(spark, data_dir)
    table, contracts = "model/month_sums", ctx.enriched
    if ctx.lake.exists(table):
        last = ctx.lake.read(table).agg(F.max("month")).first()[0]
        contracts = contracts.where(F.col("ingestion_ts") >= F.lit(last).cast("timestamp")) if last else contracts
    new = ctx.lake.write(model.month_sums(contracts), table, partition_by=["month"], gather=True)
    return model.monthly_models(ctx.lake.read(table, schema=new.schema))


# ----------------------------------------------------------------- results validation


def validate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range checks on margin, VaR and risk-metric results; failing rows are quarantined."""
    ctx = _ctx(spark, data_dir)
    p = ctx.params
    checks = validate.check_results(_impacts(ctx), _var_results(ctx), series.risk_metrics(ctx.returns, p.calculation_date, p.risk_window_days))
    stored = ctx.lake.write(checks, "validated/results")
    ctx.lake.write(validate.broken_checks(stored), "quarantine/results")
    return validate.check_summary(stored)


# ----------------------------------------------------------------- layer pipelines


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four raw feeds unchanged into bronze tables; row count per table."""

    return layers.table_counts(layers.bronze_stage(_ctx(spark, data_dir)))


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prices, FX and desk contracts into silver tables; row count per table."""

    return layers.table_counts(layers.silver_stage(_ctx(spark, data_dir)))


def dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold tables, then the three dashboard reports as ``(report, row)`` lines."""

    ctx = _ctx(spark, data_dir)
    silver = layers.silver_stage(ctx)
    return layers.report_lines(layers.report_stage(ctx, silver, layers.gold_stage(ctx, silver)))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh in order; a log of the tables each stage published."""

    return layers.refresh(spark, data_dir)


# ----------------------------------------------------------------- streams


def _stream_paths(ctx: RiskContext, name: str) -> tuple[str, str]:
    """Sink table and its checkpoint; the checkpoint is named after the table's
    location so that a table and the stream progress recorded for it always
    go together."""
    from riskframes.session import checkpoint_root, dataset_tag

    table = ctx.lake.path(f"streams/{name}")
    checkpoint = f"{checkpoint_root(ctx.spark)}/riskframes/{dataset_tag(table)}"
    return table, checkpoint


def incremental_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream newly arrived price quotes into bronze, dropping copies re-sent within a day."""
    from riskframes.schemas import COMMODITY_QUOTES
    from riskframes.streaming import incremental_ingest

    ctx = _ctx(spark, data_dir)
    table, checkpoint = _stream_paths(ctx, "price_quotes")
    q = incremental_ingest(spark, feed_pattern(data_dir, "commodity_quotes"), COMMODITY_QUOTES, "price_id", table, checkpoint)
    q.awaitTermination()
    return spark.read.schema(COMMODITY_QUOTES).parquet(table)


def incremental_fx_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream newly arrived FX quotes into bronze, dropping copies re-sent within a day."""
    from riskframes.schemas import FX_QUOTES
    from riskframes.streaming import incremental_ingest

    ctx = _ctx(spark, data_dir)
    table, checkpoint = _stream_paths(ctx, "fx_quotes")
    q = incremental_ingest(spark, feed_pattern(data_dir, "fx_quotes"), FX_QUOTES, "fx_id", table, checkpoint)
    q.awaitTermination()
    return spark.read.schema(FX_QUOTES).parquet(table)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live table of each commodity's latest clean price, maintained by a stream."""
    from riskframes.streaming import latest_price_stream

    ctx = _ctx(spark, data_dir)
    table, checkpoint = _stream_paths(ctx, "latest_prices")
    latest_price_stream(spark, feed_pattern(data_dir, "commodity_quotes"), table, checkpoint).awaitTermination()
    return spark.read.parquet(table)


def stream_contract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract table kept current from the contract feed read as a stream."""
    from riskframes.streaming import contract_upsert_stream

    ctx = _ctx(spark, data_dir)
    path, checkpoint = _stream_paths(ctx, "contracts_current")
    table = ContractTable(spark, path)
    contract_upsert_stream(spark, feed_pattern(data_dir, "contracts"), table, checkpoint).awaitTermination()
    return table.read()


def live_quote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and price range per hour of arrival, source and commodity; late quotes go to a table of their own."""
    from riskframes.streaming import quote_stats, quote_stats_stream

    lake = _ctx(spark, data_dir).lake
    quote_stats_stream(spark, feed_pattern(data_dir, "commodity_quotes"), lake, "streams/quote_stats").awaitTermination()
    return quote_stats(lake, "streams/quote_stats")


def stream_local_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity prices in each quoted currency, as price and FX quotes arrive."""
    from riskframes.streaming import local_price_stream

    lake = _ctx(spark, data_dir).lake
    local_price_stream(spark, feed_pattern(data_dir, "commodity_quotes"), feed_pattern(data_dir, "fx_quotes"), lake, "streams/local_prices").awaitTermination()
    return lake.read("streams/local_prices/table")


# ----------------------------------------------------------------- risk reports


def risk_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store portfolio VaR and margin results for the run's date, then rebuild the risk reports.

    Returns the row count of each table written. Running a date again replaces
    its rows; results of other dates stay.
    """
    return layers.table_counts(layers.risk_stage(_ctx(spark, data_dir)))
