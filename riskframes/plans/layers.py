"""The scheduled refresh: bronze → silver → gold → model → reports, then portfolio VaR and margins.

Each stage publishes its tables and hands their stored rows to the next one. So a
stage never recomputes its predecessor, a failed stage can be run again on its
own, and other jobs that publish the same tables meanwhile don't disturb it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframes.operators import clean, exposure, fx, margin, model, series, var
from riskframes.plans.context import RiskContext, RiskParams
from riskframes.sources.lake import Lake

# Bronze table names, in the order the feeds are listed.
BRONZE_TABLES = {
    "commodity_quotes": "commodity_prices",
    "fx_quotes": "fx_rates",
    "contracts": "contracts",
    "desk_trades": "desk_contracts",
}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``(table_name, row_count)``."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = counts[0]
    for f in counts[1:]:
        out = out.unionByName(f)
    return out


def bronze_stage(ctx: RiskContext) -> dict[str, DataFrame]:
    """Load the four raw feeds with declared schemas into bronze tables, unchanged."""
    return {table: ctx.lake.write(ctx.feed(feed), f"bronze/{table}") for feed, table in BRONZE_TABLES.items()}


def publish_silver(ctx: RiskContext, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as a silver table with the time of this run beside each row; returns it without that time."""
    return ctx.lake.write(clean.stamp_silver(df), f"silver/{name}").select(*df.columns)


def silver_stage(ctx: RiskContext, bronze: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Clean prices, FX rates and desk contracts into silver tables; from the feeds unless ``bronze`` tables are given."""
    raw = bronze or {table: ctx.feed(feed) for feed, table in BRONZE_TABLES.items()}
    cleaned = {
        "prices_cleaned": clean.clean_prices(raw["commodity_prices"]),
        "fx_rates": clean.clean_fx_rates(raw["fx_rates"]),
        "contracts_cleaned": clean.enrich_contracts(raw["desk_contracts"]),
    }
    return {name: publish_silver(ctx, name, df) for name, df in cleaned.items()}


def gold_stage(ctx: RiskContext, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Price volatility, per-commodity VaR and desk contract risk from the silver tables."""
    vol = ctx.lake.write(series.rolling_volatility(series.daily_returns(silver["prices_cleaned"])), "gold/price_volatility")
    cvar = ctx.lake.write(var.commodity_var(vol), "gold/value_at_risk")
    risk = ctx.lake.write(var.contract_risk(silver["contracts_cleaned"], cvar), "gold/contract_risk")
    return {"contract_risk": risk, "value_at_risk": cvar, "price_volatility": vol}


def model_stage(ctx: RiskContext, contracts: DataFrame) -> dict[str, DataFrame]:
    """Fit, save and score the margin model on silver desk contracts.

    Parameters and scores are recorded as a row of ``model/margin_model_runs``,
    which keeps every run.
    """
    split = ctx.lake.write(model.split_train_test(contracts), "model/margin_split")
    fitted = model.fit_margin_model(split)
    path = ctx.lake.new_run("model/margin_model")
    fitted.write().save(path)
    preds = ctx.lake.write(model.predict(fitted, split), "model/margin_predictions")
    coefs = model.model_coefficients(fitted, split).first()
    scores = model.score_predictions(preds).first()
    run = ctx.spark.createDataFrame(
        [(coefs.intercept, coefs.coef_quantity_mt, coefs.coef_contract_price, scores.rmse, scores.r2, coefs.n_train, scores.n_test)],
        "intercept double, coef_quantity_mt double, coef_contract_price double, rmse double, r2 double, "
        "n_train bigint, n_test bigint",
    )
    recorded = run.withColumns(
        {
            "features": F.array(*[F.lit(f) for f in model.FEATURES]),
            "model_type": F.lit("LinearRegression(solver=normal)"),
            "label": F.lit(model.LABEL),
            "model_path": F.lit(path),
            "trained_at": F.current_timestamp(),
            "model_run": F.lit(path.rpartition("=")[2]),
        }
    )
    ctx.lake.write(recorded, "model/margin_model_runs", partition_by=["model_run"])
    return {"margin_model_runs": run, "margin_predictions": preds}


def report_stage(ctx: RiskContext, silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three dashboard reports, each published as its own table; :func:`read_report` gives their order."""
    frames = {
        "contracts_by_worst_case": gold["contract_risk"].select("contract_id", "commodity", "notional_usd", "worst_case_usd", "risk_level"),
        "var_by_commodity": gold["value_at_risk"].select("commodity", "avg_price", "var_95_pct", "cvar_99_pct"),
        "book_by_commodity": exposure.book_by_commodity(silver["contracts_cleaned"]),
    }
    return {name: ctx.lake.write(df, f"reports/{name}") for name, df in frames.items()}


def report_lines(reports: dict[str, DataFrame]) -> DataFrame:
    """``(report, row)`` with ``row`` the report line as JSON, so differently shaped reports travel as one frame."""
    out = None
    for name, stored in reports.items():
        lines = stored.select(F.lit(name).alias("report"), F.to_json(F.struct(*stored.columns)).alias("row"))
        out = lines if out is None else out.unionByName(lines)
    return out


REPORT_ORDER = {
    "contracts_by_worst_case": ["worst_case_usd DESC NULLS LAST", "contract_id"],
    "var_by_commodity": ["var_95_pct DESC NULLS LAST", "commodity"],
    "book_by_commodity": ["total_notional DESC NULLS LAST", "commodity ASC NULLS LAST"],
    "var_breach_history": ["calculation_date DESC", "method", "portfolio_id"],
}


def read_report(lake: Lake, name: str) -> DataFrame:
    """A published report in its display order."""
    return lake.spark.sql(f"SELECT * FROM {{report}} ORDER BY {', '.join(REPORT_ORDER[name])}", report=lake.read(f"reports/{name}"))


# --------------------------------------------------------------------------- portfolio VaR and margins

VAR_HISTORY = "gold/var_history"
MARGINS = "gold/margin_impacts"


def store_var_results(ctx: RiskContext) -> DataFrame:
    """Both VaR methods for every portfolio, stored under the calculation date."""
    p = ctx.params
    results = var.all_var_results(ctx.weights, ctx.returns, p.confidence, p.horizon, p.portfolio_value, p.calculation_date)
    return ctx.lake.write(results, "gold/var_results", partition_by=["calculation_date"]).select(*var.VAR_RESULT_COLUMNS)


def store_margins(ctx: RiskContext) -> DataFrame:
    """Margin impacts of the clean book, stored under the as-of date, with counterparty and maturity beside them."""
    impacts = margin.margin_impacts(ctx.book, ctx.snapshot, ctx.params.as_of, keep=["counterparty", "maturity_date"])
    return ctx.lake.write(impacts.withColumn("scope", F.lit("book")), MARGINS, partition_by=["scope", "calculation_date"])


def store_trailing_var(ctx: RiskContext, between: tuple[date, date] | None = None) -> DataFrame:
    """Trailing-window VaR of every date, or of those ``between`` two, stored by calculation date."""
    p = ctx.params
    rows = var.all_trailing_var(ctx.weights, ctx.returns, p.parametric_window, p.historical_window, p.confidence, p.horizon, p.portfolio_value, between)
    return ctx.lake.write(rows, VAR_HISTORY, partition_by=["calculation_date"]).select(*var.TRAILING_COLUMNS)


def var_history(ctx: RiskContext) -> DataFrame:
    """Every stored trailing VaR result; the history is computed first if there is none."""
    return ctx.lake.read(VAR_HISTORY, schema=var.TRAILING_SCHEMA) if ctx.lake.exists(VAR_HISTORY) else store_trailing_var(ctx)


def risk_stage(ctx: RiskContext) -> dict[str, DataFrame]:
    """Store portfolio VaR and margins of the run's date, then the seven risk reports made from them.

    Running a date again replaces its rows; results of other dates stay.
    """
    p = ctx.params
    if ctx.lake.exists(VAR_HISTORY):
        store_trailing_var(ctx, (p.calculation_date, p.calculation_date))
    results, impacts = store_var_results(ctx), store_margins(ctx)
    reports = {
        "top_contracts": margin.top_contracts(impacts, p.top_k, calculation_date=p.as_of),
        "var_summary": var.var_summary(results, calculation_date=p.calculation_date),
        "volatility_summary": series.volatility_summary(ctx.returns),
        "fx_summary": fx.fx_summary(ctx.fx_rates, p.as_of, p.fx_lookback_days),
        "margin_call_alerts": margin.margin_call_alerts(impacts, calculation_date=p.as_of),
        "pnl_by_commodity": margin.pnl_by_commodity(impacts, calculation_date=p.as_of),
        "var_breach_history": var.var_breaches(var_history(ctx), p.confidence),
    }
    return {"var_results": results, "margin_impacts": impacts} | {name: ctx.lake.write(df, f"reports/{name}") for name, df in reports.items()}


def refresh(spark: SparkSession, data_dir: str, params: RiskParams | None = None) -> DataFrame:
    """Run all stages in order and return a log of what each published."""
    ctx = RiskContext(spark, data_dir, params or RiskParams())
    bronze = bronze_stage(ctx)
    silver = silver_stage(ctx, bronze)
    gold = gold_stage(ctx, silver)
    stages = {
        "bronze": bronze,
        "silver": silver,
        "gold": gold,
        "model": model_stage(ctx, silver["contracts_cleaned"]),
        "reports": report_stage(ctx, silver, gold),
        "risk": risk_stage(ctx),
    }
    log = [(stage, name, df.count()) for stage, tables in stages.items() for name, df in tables.items()]
    return spark.createDataFrame(log, "stage string, table_name string, row_count bigint")
