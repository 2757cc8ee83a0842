"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant computes one query's result from the raw feeds, registered as
views under their feed names (``commodity_quotes``, ``fx_quotes``,
``contracts``, ``desk_trades``, ``portfolio_weights``). The test-suite runs
them in DuckDB and compares them with the Spark jobs; they are a
specification, not an execution path. Defaults match the jobs: as-of and
calculation date 2026-12-31, confidence 0.99, horizon 1, value 1,000,000.
"""

from __future__ import annotations

from riskframes.functions.normal import normal_constants


def _trim(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _code(col: str) -> str:
    k = f"lower({_trim(col)})"
    return (
        f"CASE WHEN {k} IN ('ni', 'nickel') THEN 'Ni' WHEN {k} IN ('co', 'cobalt') THEN 'Co' "
        f"WHEN {k} IN ('li', 'lithium carbonate') THEN 'Li' WHEN {k} = 'mhp' THEN 'MHP' "
        f"WHEN {k} IN ('cu', 'copper') THEN 'Cu' WHEN {k} IN ('fe', 'iron ore') THEN 'Fe' END"
    )


def _date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({col} AS DATE) END"


def _r(expr: str, n: int) -> str:
    s = 10**n
    return f"(sign({expr}) * floor(abs({expr}) * {s} + 0.5) / {s})"


def _positive(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND {col} > 0)"


CURRENCY_LIST = "('USD', 'AUD', 'CAD', 'CNY', 'EUR', 'JPY', 'GBP', 'ZAR', 'CHF', 'BRL')"

# Silver prices: valid quotes, earliest arrival per commodity and day.
CLEAN_PRICES_SQL = f"""
SELECT price_id, commodity, price_date, price_usd, unit, source, ingestion_ts, 0.95 AS quality_score
FROM (
  SELECT *, row_number() OVER (PARTITION BY commodity, price_date
                               ORDER BY ingestion_ts, price_id, price_usd, unit, source) AS rn
  FROM (SELECT price_id, {_code('commodity')} AS commodity, {_date('price_date')} AS price_date, price_usd,
               coalesce(unit, 'USD/t') AS unit, coalesce(source, 'LME') AS source, ingestion_ts
        FROM commodity_quotes) v
  WHERE commodity IS NOT NULL AND price_date IS NOT NULL AND {_positive('price_usd')}
) WHERE rn = 1
"""

# Silver FX rates: valid quotes, earliest arrival per currency and day.
CLEAN_FX_RATES_SQL = f"""
SELECT currency, price_date, rate_to_usd, bid, ask, source, fx_id, ingestion_ts, 0.98 AS quality_score
FROM (
  SELECT *, row_number() OVER (PARTITION BY currency, price_date
                               ORDER BY ingestion_ts, fx_id, rate_to_usd, bid, ask, source) AS rn
  FROM (SELECT upper({_trim('currency')}) AS currency, {_date('price_date')} AS price_date, rate_to_usd, bid, ask,
               source, fx_id, ingestion_ts FROM fx_quotes) v
  WHERE currency IN {CURRENCY_LIST} AND price_date IS NOT NULL AND {_positive('rate_to_usd')}
) WHERE rn = 1
"""

_CONTRACTS_NORMALISED = f"""
SELECT contract_id, lower({_trim('contract_type')}) AS contract_type, {_code('commodity')} AS commodity,
       notional_volume_tonnes, strike_price_usd, current_price_usd, contract_date, maturity_date,
       {_trim('counterparty')} AS counterparty, coalesce(upper({_trim('currency')}), 'USD') AS currency,
       coalesce(fx_rate, 1.0) AS fx_rate, margin_pct, coalesce(lower({_trim('status')}), 'active') AS status,
       portfolio_id, ingestion_ts
FROM contracts
"""

# Clean contract book: valid contracts, earliest-arrived valid version per id.
CLEAN_CONTRACTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY ingestion_ts, notional_volume_tonnes,
           margin_pct NULLS LAST, strike_price_usd NULLS LAST, contract_type, commodity, current_price_usd,
           contract_date, maturity_date, counterparty, currency, fx_rate, status, portfolio_id) AS rn
  FROM ({_CONTRACTS_NORMALISED}) n
  WHERE contract_type IN ('physical', 'forward', 'future', 'swap', 'option') AND commodity IS NOT NULL
    AND {_positive('notional_volume_tonnes')} AND contract_date IS NOT NULL AND maturity_date IS NOT NULL
    AND counterparty IS NOT NULL AND counterparty <> '' AND currency IN {CURRENCY_LIST}
) WHERE rn = 1
"""

# Silver desk contracts with notional at contract price and the percent margin amount.
ENRICH_CONTRACTS_SQL = f"""
SELECT contract_id, commodity, quantity_mt, contract_price, margin_pct, counterparty, contract_date, ingestion_ts,
       notional_usd, {_r('notional_usd * margin_pct / 100.0', 2)} AS margin_usd, 0.95 AS quality_score
FROM (
  SELECT contract_id, {_code('commodity')} AS commodity, quantity_mt, contract_price, margin_pct,
         {_trim('customer')} AS counterparty, {_date('start_date')} AS contract_date, ingestion_ts,
         {_r('quantity_mt * contract_price', 2)} AS notional_usd,
         row_number() OVER (PARTITION BY contract_id ORDER BY ingestion_ts, quantity_mt NULLS LAST,
                            contract_price NULLS LAST, margin_pct NULLS LAST, commodity, customer, start_date) AS rn
  FROM desk_trades
) WHERE rn = 1
"""

DAILY_RETURNS_SQL = f"""
SELECT commodity, price_date, price_usd, lag(price_usd) OVER w AS prev_price,
       (price_usd - lag(price_usd) OVER w) / lag(price_usd) OVER w AS daily_return
FROM ({CLEAN_PRICES_SQL}) p
WINDOW w AS (PARTITION BY commodity ORDER BY price_date)
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT *, {_r('100.0 * volatility_3d', 4)} AS volatility_pct FROM (
  SELECT *, stddev_samp(daily_return) OVER (PARTITION BY commodity ORDER BY price_date
                                            ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS volatility_3d
  FROM ({DAILY_RETURNS_SQL}) r
)
"""

COMMODITY_VAR_SQL = f"""
SELECT commodity, avg_price, avg_vol_pct,
       {_r('avg_price * 1.65 * avg_vol_pct / 100.0', 2)} AS var_95_pct,
       {_r('avg_price * 2.33 * avg_vol_pct / 100.0', 2)} AS cvar_99_pct
FROM (SELECT commodity, avg(price_usd) AS avg_price, avg(volatility_pct) AS avg_vol_pct
      FROM ({ROLLING_VOLATILITY_SQL}) v GROUP BY commodity)
"""

_RISK_LEVEL = "CASE WHEN worst_case_usd > 1000000 THEN 'High' WHEN worst_case_usd > 100000 THEN 'Medium' ELSE 'Low' END"

CONTRACTS_BY_WORST_CASE_SQL = f"""
SELECT contract_id, commodity, notional_usd, worst_case_usd, {_RISK_LEVEL} AS risk_level FROM (
  SELECT e.contract_id, e.commodity, e.notional_usd, {_r('e.quantity_mt * v.var_95_pct', 2)} AS worst_case_usd
  FROM ({ENRICH_CONTRACTS_SQL}) e JOIN ({COMMODITY_VAR_SQL}) v ON e.commodity = v.commodity
) ORDER BY worst_case_usd DESC NULLS LAST, contract_id
"""

VAR_BY_COMMODITY_SQL = f"""
SELECT commodity, avg_price, var_95_pct, cvar_99_pct FROM ({COMMODITY_VAR_SQL}) v
ORDER BY var_95_pct DESC NULLS LAST, commodity
"""

BOOK_BY_COMMODITY_SQL = f"""
SELECT commodity, count(*) AS contracts, sum(notional_usd) AS total_notional, avg(margin_pct) AS avg_margin
FROM ({ENRICH_CONTRACTS_SQL}) e GROUP BY commodity ORDER BY total_notional DESC NULLS LAST, commodity NULLS LAST
"""

COMMODITY_VOLATILITY_SQL = f"""
SELECT commodity, count(daily_return) AS n_returns, stddev_samp(daily_return) AS daily_vol,
       stddev_samp(daily_return) * sqrt(252) AS annualized_vol
FROM ({DAILY_RETURNS_SQL}) r GROUP BY commodity
"""

MAX_DRAWDOWN_SQL = f"""
SELECT commodity, count(*) AS n_prices, max(dd) AS max_drawdown FROM (
  SELECT commodity, (max(price_usd) OVER w - price_usd) / max(price_usd) OVER w AS dd
  FROM ({CLEAN_PRICES_SQL}) p
  WINDOW w AS (PARTITION BY commodity ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) GROUP BY commodity
"""

VOLATILITY_SUMMARY_SQL = f"""
SELECT commodity, count(*) AS data_points,
       {_r('avg(daily_return)', 6)} AS avg_daily_return,
       {_r('stddev_samp(daily_return)', 6)} AS daily_vol,
       {_r('stddev_samp(daily_return) * sqrt(252)', 4)} AS annualized_vol,
       {_r('min(daily_return)', 6)} AS min_return,
       {_r('max(daily_return)', 6)} AS max_return,
       {_r('arg_max(price_usd, price_date) - arg_min(price_usd, price_date)', 2)} AS price_change
FROM ({DAILY_RETURNS_SQL}) r GROUP BY commodity
ORDER BY annualized_vol DESC NULLS LAST, commodity
"""

MARKET_SNAPSHOT_SQL = f"""
SELECT 'commodity' AS kind, commodity AS code, max(price_date) AS price_date, arg_max(price_usd, price_date) AS value
FROM ({CLEAN_PRICES_SQL}) p WHERE price_date <= DATE '2026-12-31' GROUP BY commodity
UNION ALL
SELECT 'currency', currency, max(price_date), arg_max(rate_to_usd, price_date)
FROM ({CLEAN_FX_RATES_SQL}) f WHERE price_date <= DATE '2026-12-31' GROUP BY currency
"""

FX_SUMMARY_SQL = f"""
SELECT currency, {_r('avg(rate_to_usd)', 4)} AS avg_fx_rate, {_r('min(rate_to_usd)', 4)} AS min_fx_rate,
       {_r('max(rate_to_usd)', 4)} AS max_fx_rate, count(DISTINCT price_date) AS data_points
FROM ({CLEAN_FX_RATES_SQL}) f WHERE price_date >= DATE '2026-12-01'
GROUP BY currency ORDER BY avg_fx_rate, currency
"""

_WEIGHTS = f"""
SELECT portfolio_id, commodity, arg_max(weight, (updated_at, weight)) AS weight
FROM (SELECT portfolio_id, {_code('commodity')} AS commodity, weight, updated_at FROM portfolio_weights) w
WHERE commodity IS NOT NULL AND weight IS NOT NULL
GROUP BY portfolio_id, commodity
"""

PORTFOLIO_RETURNS_SQL = f"""
WITH w AS ({_WEIGHTS}),
     n AS (SELECT portfolio_id, count(*) AS n_assets FROM w GROUP BY portfolio_id),
     r AS (SELECT commodity, price_date, daily_return FROM ({DAILY_RETURNS_SQL}) x WHERE daily_return IS NOT NULL)
SELECT w.portfolio_id, r.price_date, sum(w.weight * r.daily_return) AS portfolio_return,
       CAST(any_value(n.n_assets) AS INTEGER) AS n_assets
FROM w JOIN r ON w.commodity = r.commodity JOIN n ON n.portfolio_id = w.portfolio_id
GROUP BY w.portfolio_id, r.price_date
HAVING count(*) = any_value(n.n_assets)
"""

# Normal quantile and density at 99% confidence, as exact double literals.
_Z99, _PHI99 = (repr(v) for v in normal_constants(0.99))

PARAMETRIC_VAR_SQL = f"""
WITH m AS (
  SELECT p.portfolio_id, count(r.portfolio_return) AS n_obs, avg(r.portfolio_return) AS m,
         stddev_samp(r.portfolio_return) AS s
  FROM (SELECT DISTINCT portfolio_id FROM ({_WEIGHTS}) w0) p
  LEFT JOIN ({PORTFOLIO_RETURNS_SQL}) r ON r.portfolio_id = p.portfolio_id
  GROUP BY p.portfolio_id
), l AS (SELECT *, {_Z99} * s * 1.0 - m * 1.0 AS loss, s * 1.0 * {_PHI99} / (1.0 - 0.99) AS es FROM m)
SELECT portfolio_id, 'parametric' AS method, 0.99 AS confidence_level, 1 AS time_horizon_days,
       DATE '2026-12-31' AS calculation_date, 1000000.0 AS portfolio_value_usd, n_obs,
       CASE WHEN n_obs >= 2 THEN {_r('abs(loss * 1000000.0)', 2)} END AS var_usd,
       CASE WHEN n_obs >= 2 THEN {_r('abs(loss) * 100.0', 4)} END AS var_pct,
       CASE WHEN n_obs >= 2 THEN {_r('abs((m * 1.0 + es) * 1000000.0)', 2)} END AS cvar_usd,
       CASE WHEN n_obs >= 2 THEN {_r('loss * 1000000.0', 2)} END AS loss_usd,
       CAST(NULL AS BIGINT) AS breaches_last_year,
       {_r('(1.0 - 0.99) * 252.0 / 1.0', 1)} AS expected_breaches,
       CASE WHEN n_obs >= 2 THEN {_r('(es - m * 1.0) * 1000000.0', 2)} END AS expected_shortfall_usd
FROM l
"""

HISTORICAL_VAR_SQL = f"""
WITH r AS (
  SELECT portfolio_id, portfolio_return AS x,
         row_number() OVER (PARTITION BY portfolio_id ORDER BY portfolio_return) AS rn,
         count(*) OVER (PARTITION BY portfolio_id) AS n
  FROM ({PORTFOLIO_RETURNS_SQL}) p
), k AS (SELECT *, greatest(0, least(CAST(floor((1.0 - 0.99) * CAST(n AS DOUBLE)) AS BIGINT), n - 1)) AS k FROM r),
xk AS (SELECT portfolio_id, any_value(n) AS n, max(CASE WHEN rn = k + 1 THEN x END) AS xk,
              avg(CASE WHEN rn <= k + 1 THEN x END) AS tail FROM k GROUP BY portfolio_id),
b AS (SELECT xk.portfolio_id, count(r.x) FILTER (WHERE r.x < xk.xk) AS breaches FROM xk JOIN r USING (portfolio_id)
      GROUP BY xk.portfolio_id),
p AS (SELECT DISTINCT portfolio_id FROM ({_WEIGHTS}) w0)
SELECT p.portfolio_id, 'historical_simulation' AS method, 0.99 AS confidence_level, 1 AS time_horizon_days,
       DATE '2026-12-31' AS calculation_date, 1000000.0 AS portfolio_value_usd, coalesce(xk.n, 0) AS n_obs,
       {_r('abs(xk.xk * 1000000.0)', 2)} AS var_usd, {_r('abs(xk.xk) * 100.0', 4)} AS var_pct,
       {_r('abs(xk.tail) * 1000000.0', 2)} AS cvar_usd, {_r('-xk.xk * 1000000.0', 2)} AS loss_usd,
       b.breaches AS breaches_last_year, CASE WHEN xk.n > 0 THEN {_r('(1.0 - 0.99) * CAST(xk.n AS DOUBLE)', 1)} END AS expected_breaches
FROM p LEFT JOIN xk USING (portfolio_id) LEFT JOIN b USING (portfolio_id)
"""

_SCHEDULE = """
(VALUES ('Ni', 0.12, 0.05), ('Co', 0.15, 0.08), ('Li', 0.18, 0.12), ('MHP', 0.14, 0.07), ('Cu', 0.08, 0.04),
        ('Fe', 0.10, 0.03)) AS s(commodity, base_rate, buffer_rate)
"""

_IMPACTS_RAW = f"""
WITH c AS ({CLEAN_CONTRACTS_SQL}),
snap AS ({MARKET_SNAPSHOT_SQL}),
priced AS (
  SELECT c.*, px.value AS _price, fx.value AS _fx,
         coalesce(px.value, 0.0) AS price, coalesce(fx.value, 1.0) AS fxv,
         coalesce(s.base_rate, 0.10) AS sched_base, coalesce(s.buffer_rate, 0.05) AS buffer_rate
  FROM c
  LEFT JOIN snap px ON px.kind = 'commodity' AND px.code = c.commodity
  LEFT JOIN snap fx ON fx.kind = 'currency' AND fx.code = c.currency
  LEFT JOIN {_SCHEDULE} ON s.commodity = c.commodity
), raw AS (
  SELECT contract_id, commodity, portfolio_id, counterparty, currency,
         notional_volume_tonnes * price AS notional,
         (price - coalesce(nullif(strike_price_usd, 0.0), price)) * notional_volume_tonnes AS mtm,
         (price - coalesce(nullif(strike_price_usd, 0.0), price)) * notional_volume_tonnes * fxv AS pnl,
         notional_volume_tonnes * price * buffer_rate AS buffer,
         notional_volume_tonnes * price * coalesce(nullif(margin_pct, 0.0), sched_base)
           + notional_volume_tonnes * price * buffer_rate AS required,
         _price IS NULL AS price_missing, _fx IS NULL AS fx_missing
  FROM priced
), tot AS (SELECT portfolio_id, sum(notional) AS s FROM raw GROUP BY portfolio_id)
SELECT raw.*, CASE WHEN tot.s = 0 THEN 1.0 ELSE tot.s END AS book_total
FROM raw JOIN tot ON raw.portfolio_id IS NOT DISTINCT FROM tot.portfolio_id
"""

CONTRACT_MARGINS_SQL = f"""
SELECT contract_id, commodity, portfolio_id, DATE '2026-12-31' AS calculation_date,
       {_r('notional', 2)} AS notional_usd, {_r('mtm', 2)} AS mark_to_market_usd, {_r('pnl', 2)} AS unrealized_pnl_usd,
       {_r('required', 2)} AS margin_required_usd, {_r('buffer', 2)} AS margin_buffer_usd,
       pnl < -0.05 * required AS margin_call_triggered,
       {_r(_r('notional', 2) + ' / book_total * 100.0', 2)} AS exposure_contribution_pct,
       price_missing, fx_missing
FROM ({_IMPACTS_RAW}) i
ORDER BY notional_usd DESC, contract_id
"""

MARGIN_SUMMARY_SQL = f"""
SELECT portfolio_id, total_notional_usd, total_mtm_usd, total_unrealized_pnl_usd, total_margin_required_usd,
       total_margin_buffer_usd, margin_calls, contract_count,
       {_r('total_margin_required_usd / greatest(total_notional_usd, 1.0) * 100.0', 4)} AS avg_margin_pct
FROM (
  SELECT portfolio_id,
         CAST(sum(CAST(notional_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_notional_usd,
         CAST(sum(CAST(mark_to_market_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_mtm_usd,
         CAST(sum(CAST(unrealized_pnl_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_unrealized_pnl_usd,
         CAST(sum(CAST(margin_required_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_margin_required_usd,
         CAST(sum(CAST(margin_buffer_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_margin_buffer_usd,
         count(*) FILTER (WHERE margin_call_triggered) AS margin_calls, count(*) AS contract_count
  FROM ({CONTRACT_MARGINS_SQL}) m GROUP BY portfolio_id
)
"""

PNL_BY_COMMODITY_SQL = f"""
SELECT commodity, total_notional, total_mtm, total_pnl,
       CASE WHEN total_notional <> 0 THEN {_r('total_pnl / total_notional * 100.0', 4)} END AS pnl_pct, contract_count
FROM (
  SELECT commodity,
         CAST(sum(CAST(notional_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_notional,
         CAST(sum(CAST(mark_to_market_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_mtm,
         CAST(sum(CAST(unrealized_pnl_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_pnl,
         count(*) AS contract_count
  FROM ({CONTRACT_MARGINS_SQL}) m GROUP BY commodity
) ORDER BY total_pnl, commodity
"""

TOP_CONTRACTS_SQL = f"""
SELECT contract_id, commodity, notional_usd, mark_to_market_usd, unrealized_pnl_usd, margin_required_usd,
       margin_call_triggered, exposure_contribution_pct
FROM ({CONTRACT_MARGINS_SQL}) m ORDER BY notional_usd DESC, contract_id LIMIT 10
"""

COUNTERPARTY_MARGIN_CALLS_SQL = f"""
WITH m AS ({CONTRACT_MARGINS_SQL}), c AS ({CLEAN_CONTRACTS_SQL})
SELECT min(c.counterparty) AS counterparty, count(*) AS contracts,
       count(*) FILTER (WHERE m.margin_call_triggered) AS margin_calls,
       coalesce(CAST(sum(CAST(m.unrealized_pnl_usd AS DECIMAL(38, 2))) FILTER (WHERE m.margin_call_triggered) AS DOUBLE), 0.0)
         AS call_pnl_usd,
       CAST(sum(CAST(m.margin_required_usd AS DECIMAL(38, 2))) AS DOUBLE) AS margin_required_usd
FROM m JOIN c USING (contract_id)
GROUP BY lower(c.counterparty)
"""

NORMALIZE_FX_SQL = f"""
WITH c AS ({CLEAN_CONTRACTS_SQL}), f AS ({CLEAN_FX_RATES_SQL})
SELECT c.contract_id, c.currency, c.contract_date,
       CASE WHEN c.currency <> 'USD' THEN f.price_date END AS rate_date,
       CASE WHEN c.currency = 'USD' THEN 1.0 ELSE f.rate_to_usd END AS rate_to_usd
FROM c ASOF LEFT JOIN f ON c.currency = f.currency AND c.contract_date >= f.price_date
"""

RETURN_COVARIANCE_SQL = f"""
WITH w AS ({_WEIGHTS}),
     pr AS ({PORTFOLIO_RETURNS_SQL}),
     r AS (SELECT commodity, price_date, daily_return FROM ({DAILY_RETURNS_SQL}) x),
     obs AS (SELECT w.portfolio_id, w.commodity, pr.price_date, r.daily_return
             FROM w JOIN pr ON pr.portfolio_id = w.portfolio_id
             JOIN r ON r.commodity = w.commodity AND r.price_date = pr.price_date),
     n AS (SELECT portfolio_id, count(*) AS n_obs FROM pr GROUP BY portfolio_id)
SELECT a.portfolio_id, a.commodity AS commodity_a, b.commodity AS commodity_b,
       CASE WHEN any_value(coalesce(n.n_obs, 0)) >= 2 THEN covar_samp(oa.daily_return, ob.daily_return) END AS covariance,
       avg(oa.daily_return) AS mean_a, any_value(coalesce(n.n_obs, 0)) AS n_obs
FROM w a JOIN w b ON a.portfolio_id = b.portfolio_id
LEFT JOIN n ON n.portfolio_id = a.portfolio_id
LEFT JOIN obs oa ON oa.portfolio_id = a.portfolio_id AND oa.commodity = a.commodity
LEFT JOIN obs ob ON ob.portfolio_id = a.portfolio_id AND ob.commodity = b.commodity AND ob.price_date = oa.price_date
GROUP BY a.portfolio_id, a.commodity, b.commodity
"""

def _errors(*checks: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for cond, code in checks)
    return f"list_filter([{items}], lambda e: e IS NOT NULL)"


_PRICE_ERRORS = _errors(
    ("commodity IS NULL", "missing_commodity"),
    (f"commodity IS NOT NULL AND {_code('commodity')} IS NULL", "unknown_commodity"),
    ("price_date IS NULL", "missing_date"),
    (f"price_date IS NOT NULL AND {_date('price_date')} IS NULL", "invalid_date"),
    ("price_usd IS NULL", "missing_price"),
    (f"price_usd IS NOT NULL AND NOT {_positive('price_usd')}", "non_positive_price"),
)

# Every raw quote with its code, parsed date, defaults and ordered error list.
VALIDATE_PRICES_SQL = f"""
SELECT price_id, {_code('commodity')} AS commodity, {_date('price_date')} AS price_date, price_usd,
       coalesce(unit, 'USD/t') AS unit, coalesce(source, 'LME') AS source, ingestion_ts,
       {_PRICE_ERRORS} AS errors, len({_PRICE_ERRORS}) = 0 AS is_valid
FROM commodity_quotes
"""

_CONTRACT_ERRORS = _errors(
    ("contract_type IS NULL OR contract_type NOT IN ('physical', 'forward', 'future', 'swap', 'option')", "unknown_contract_type"),
    ("commodity IS NULL", "unknown_commodity"),
    (f"NOT {_positive('notional_volume_tonnes')}", "non_positive_volume"),
    ("contract_date IS NULL", "missing_contract_date"),
    ("maturity_date IS NULL", "missing_maturity_date"),
    ("counterparty IS NULL OR counterparty = ''", "missing_counterparty"),
    (f"currency NOT IN {CURRENCY_LIST}", "unknown_currency"),
)

# Every raw contract, normalised, with its ordered error list.
VALIDATE_CONTRACTS_SQL = f"""
SELECT *, {_CONTRACT_ERRORS} AS errors, len({_CONTRACT_ERRORS}) = 0 AS is_valid
FROM ({_CONTRACTS_NORMALISED}) n
"""

# Rejected raw rows by table, error and (defaulted) source.
QUARANTINE_SUMMARY_SQL = f"""
WITH p AS (SELECT source, unnest(errors) AS error FROM ({VALIDATE_PRICES_SQL}) v),
     pt AS (SELECT coalesce(source, 'LME') AS source, count(*) AS total_rows FROM commodity_quotes GROUP BY 1),
     c AS (SELECT unnest(errors) AS error FROM ({VALIDATE_CONTRACTS_SQL}) v)
SELECT 'commodity_quotes' AS table_name, p.error, p.source, count(*) AS rejected_rows, any_value(pt.total_rows) AS total_rows
FROM p JOIN pt ON p.source = pt.source GROUP BY p.error, p.source
UNION ALL
SELECT 'contracts', error, CAST(NULL AS VARCHAR), count(*), (SELECT count(*) FROM contracts) FROM c GROUP BY error
"""

# Per price date: commodities with a clean price and the codes missing, in code order.
SERIES_COMPLETENESS_SQL = f"""
SELECT price_date, CAST(len(present) AS INTEGER) AS n_commodities,
       list_filter(['Ni', 'Co', 'Li', 'MHP', 'Cu', 'Fe'], lambda c: NOT list_contains(present, c)) AS missing,
       len(present) = 6 AS is_complete
FROM (SELECT price_date, list(DISTINCT commodity) AS present FROM ({CLEAN_PRICES_SQL}) p GROUP BY price_date)
"""

# Five-day overlapping sums of portfolio returns, full windows only.
HORIZON_RETURNS_SQL = f"""
SELECT portfolio_id, price_date, horizon_return FROM (
  SELECT portfolio_id, price_date,
         sum(portfolio_return) OVER (PARTITION BY portfolio_id ORDER BY price_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
           AS horizon_return,
         row_number() OVER (PARTITION BY portfolio_id ORDER BY price_date) AS i
  FROM ({PORTFOLIO_RETURNS_SQL}) p
) WHERE i >= 5
"""

# Each weighted commodity's contribution to parametric VaR, raw and Euler.
COMPONENT_VAR_SQL = f"""
WITH w AS ({_WEIGHTS}),
     pr AS ({PORTFOLIO_RETURNS_SQL}),
     r AS (SELECT commodity, price_date, daily_return FROM ({DAILY_RETURNS_SQL}) x),
     obs AS (SELECT w.portfolio_id, w.commodity, r.daily_return, pr.portfolio_return
             FROM w JOIN pr ON pr.portfolio_id = w.portfolio_id
             JOIN r ON r.commodity = w.commodity AND r.price_date = pr.price_date),
     m AS (SELECT portfolio_id, count(*) AS n_obs, stddev_samp(portfolio_return) AS s FROM pr GROUP BY portfolio_id),
     c AS (SELECT portfolio_id, commodity, covar_samp(daily_return, portfolio_return) AS cov FROM obs GROUP BY ALL)
SELECT w.portfolio_id, w.commodity, w.weight, coalesce(m.n_obs, 0) AS n_obs,
       CASE WHEN m.n_obs >= 2 THEN {_r(f'{_Z99} * c.cov * 1.0 * w.weight * 1000000.0', 2)} END AS component_var_usd,
       CASE WHEN m.n_obs >= 2 AND m.s <> 0 THEN {_r(f'{_Z99} * c.cov * 1.0 * w.weight * 1000000.0 / m.s', 2)} END
         AS euler_var_usd
FROM w LEFT JOIN m USING (portfolio_id) LEFT JOIN c USING (portfolio_id, commodity)
"""

_MARGINED = f"""
SELECT m.*, c.currency, c.counterparty FROM ({CONTRACT_MARGINS_SQL}) m JOIN ({CLEAN_CONTRACTS_SQL}) c USING (contract_id)
"""

_MONEY = "CAST(sum(CAST({0} AS DECIMAL(38, 2))) AS DOUBLE)"

# Notional and P&L rolled up by commodity, currency and counterparty.
EXPOSURE_SUMMARY_SQL = f"""
SELECT CAST(CASE GROUPING(commodity, currency, cp) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS grouping_level,
       commodity, currency, CASE WHEN GROUPING(commodity, currency, cp) = 0 THEN min(counterparty) END AS counterparty,
       count(*) AS contracts, {_MONEY.format('notional_usd')} AS notional_usd,
       {_MONEY.format('unrealized_pnl_usd')} AS unrealized_pnl_usd
FROM (SELECT *, lower(counterparty) AS cp FROM ({_MARGINED}) x)
GROUP BY ROLLUP (commodity, currency, cp)
"""

# Five largest counterparties per commodity by margined notional, with shares.
COUNTERPARTY_EXPOSURE_SQL = f"""
WITH g AS (
  SELECT commodity, lower(counterparty) AS cp, min(counterparty) AS counterparty, count(*) AS contracts,
         {_MONEY.format('notional_usd')} AS notional_usd
  FROM ({_MARGINED}) x GROUP BY commodity, lower(counterparty)
), t AS (SELECT commodity, {_MONEY.format('notional_usd')} AS total FROM ({CONTRACT_MARGINS_SQL}) m GROUP BY commodity),
r AS (SELECT g.*, row_number() OVER (PARTITION BY commodity ORDER BY notional_usd DESC, counterparty) AS rank FROM g)
SELECT r.commodity, CAST(r.rank AS INTEGER) AS rank, r.counterparty, r.contracts, r.notional_usd,
       CASE WHEN t.total <> 0 THEN {_r('r.notional_usd / t.total * 100.0', 2)} END AS share_pct
FROM r JOIN t USING (commodity) WHERE r.rank <= 5
"""

# Triggered margin calls with counterparty and maturity, worst P&L first.
MARGIN_CALL_ALERTS_SQL = f"""
SELECT m.contract_id, m.commodity, m.notional_usd, m.unrealized_pnl_usd, m.margin_required_usd, m.margin_buffer_usd,
       m.exposure_contribution_pct, m.calculation_date, c.counterparty, c.maturity_date
FROM ({CONTRACT_MARGINS_SQL}) m LEFT JOIN ({CLEAN_CONTRACTS_SQL}) c USING (contract_id)
WHERE m.margin_call_triggered
ORDER BY m.unrealized_pnl_usd, m.contract_id
"""

# Latest VaR results, one line per portfolio and method.
VAR_SUMMARY_SQL = f"""
SELECT portfolio_id, method, confidence_level, time_horizon_days, var_usd, cvar_usd, portfolio_value_usd, var_pct,
       calculation_date
FROM (SELECT * EXCLUDE (expected_shortfall_usd) FROM ({PARAMETRIC_VAR_SQL}) p UNION ALL BY NAME SELECT * FROM ({HISTORICAL_VAR_SQL}) h)
ORDER BY portfolio_id, method
"""

# Weekday FX grid from each currency's first clean date, last known rate carried.
FX_DAILY_FILL_SQL = f"""
WITH f AS (SELECT * FROM ({CLEAN_FX_RATES_SQL}) x WHERE price_date <= DATE '2026-12-31'),
g AS (
  SELECT currency, CAST(d AS DATE) AS price_date
  FROM (SELECT currency, min(price_date) AS first FROM f GROUP BY currency),
       LATERAL (SELECT unnest(generate_series(first, DATE '2026-12-31', INTERVAL 1 DAY)) AS d)
  WHERE dayofweek(CAST(d AS DATE)) NOT IN (0, 6)
)
SELECT g.currency, g.price_date, f.price_date AS rate_date, f.rate_to_usd, f.price_date <> g.price_date AS is_filled
FROM g ASOF LEFT JOIN f ON g.currency = f.currency AND g.price_date >= f.price_date
"""

# Trailing-252 risk statistics per commodity with population moments.
RISK_METRICS_SQL = f"""
WITH r AS (
  SELECT * FROM (
    SELECT commodity, price_date, price_usd, daily_return,
           row_number() OVER (PARTITION BY commodity ORDER BY price_date DESC) AS rn
    FROM ({DAILY_RETURNS_SQL}) x WHERE price_date <= DATE '2026-12-31' AND daily_return IS NOT NULL
  ) WHERE rn <= 252
), dd AS (
  SELECT commodity, (max(price_usd) OVER w - price_usd) / max(price_usd) OVER w AS dd
  FROM r WINDOW w AS (PARTITION BY commodity ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), mo AS (
  SELECT commodity, count(*) AS n, avg(daily_return) AS mean, stddev_samp(daily_return) AS sd FROM r GROUP BY commodity
), c AS (
  SELECT r.commodity, avg(power(daily_return - mo.mean, 2)) AS m2, avg(power(daily_return - mo.mean, 3)) AS m3,
         avg(power(daily_return - mo.mean, 4)) AS m4
  FROM r JOIN mo USING (commodity) GROUP BY r.commodity
)
SELECT mo.commodity, DATE '2026-12-31' AS calculation_date, 252 AS window_days, mo.n AS n_obs,
       100.0 * sqrt(252) * mo.sd AS daily_volatility, mo.mean AS mean_return,
       CASE WHEN c.m2 <> 0 THEN c.m3 / power(c.m2, 1.5) END AS skewness,
       CASE WHEN c.m2 <> 0 THEN c.m4 / (c.m2 * c.m2) - 3.0 END AS kurtosis,
       100.0 * (SELECT max(dd) FROM dd WHERE dd.commodity = mo.commodity) AS max_drawdown_pct
FROM mo JOIN c USING (commodity)
"""

# Clean contracts with their commodity's per-tonne 95% VaR and worst case.
CONTRACT_WORST_CASE_SQL = f"""
SELECT contract_id, commodity, portfolio_id, counterparty, notional_volume_tonnes, pv95, worst_case_usd,
       {_RISK_LEVEL} AS risk_level
FROM (
  SELECT c.*, v.var_95_pct AS pv95, {_r('c.notional_volume_tonnes * v.var_95_pct', 2)} AS worst_case_usd
  FROM ({CLEAN_CONTRACTS_SQL}) c JOIN ({COMMODITY_VAR_SQL}) v USING (commodity)
)
"""

# Desk trades mapped to canonical contract columns, row for row.
INGEST_CONTRACTS_SQL = f"""
SELECT contract_id, {_code('commodity')} AS commodity, quantity_mt, contract_price AS strike_price_usd,
       margin_pct / 100.0 AS margin_rate, {_trim('customer')} AS counterparty, {_date('start_date')} AS contract_date,
       'USD' AS currency, 'forward' AS contract_type, ingestion_ts
FROM desk_trades
"""


# Margin impacts of every live contract at each month-end of 2025-2026, with as-of snapshots.
MARGIN_HISTORY_SQL = f"""
WITH c AS ({CLEAN_CONTRACTS_SQL}),
p AS ({CLEAN_PRICES_SQL}),
f AS ({CLEAN_FX_RATES_SQL}),
d AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS d
      FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS m)),
live AS (SELECT c.*, d.d AS calculation_date FROM c JOIN d ON c.contract_date <= d.d AND d.d <= c.maturity_date),
px AS (SELECT live.*, p.price_usd AS _price FROM live ASOF LEFT JOIN p
       ON live.commodity = p.commodity AND live.calculation_date >= p.price_date),
priced AS (
  SELECT px.*, f.rate_to_usd AS _fx, coalesce(px._price, 0.0) AS price, coalesce(f.rate_to_usd, 1.0) AS fxv,
         coalesce(s.base_rate, 0.10) AS sched_base, coalesce(s.buffer_rate, 0.05) AS buffer_rate
  FROM px ASOF LEFT JOIN f ON px.currency = f.currency AND px.calculation_date >= f.price_date
  LEFT JOIN {_SCHEDULE} ON s.commodity = px.commodity
), raw AS (
  SELECT contract_id, commodity, portfolio_id, calculation_date,
         notional_volume_tonnes * price AS notional,
         (price - coalesce(nullif(strike_price_usd, 0.0), price)) * notional_volume_tonnes AS mtm,
         (price - coalesce(nullif(strike_price_usd, 0.0), price)) * notional_volume_tonnes * fxv AS pnl,
         notional_volume_tonnes * price * buffer_rate AS buffer,
         notional_volume_tonnes * price * coalesce(nullif(margin_pct, 0.0), sched_base)
           + notional_volume_tonnes * price * buffer_rate AS required
  FROM priced
), tot AS (SELECT portfolio_id, calculation_date, sum(notional) AS s FROM raw GROUP BY ALL)
SELECT contract_id, commodity, raw.portfolio_id, raw.calculation_date,
       {_r('notional', 2)} AS notional_usd, {_r('mtm', 2)} AS mark_to_market_usd, {_r('pnl', 2)} AS unrealized_pnl_usd,
       {_r('required', 2)} AS margin_required_usd, {_r('buffer', 2)} AS margin_buffer_usd,
       pnl < -0.05 * required AS margin_call_triggered,
       {_r(_r('notional', 2) + ' / CASE WHEN tot.s = 0 THEN 1.0 ELSE tot.s END * 100.0', 2)} AS exposure_contribution_pct
FROM raw JOIN tot ON raw.portfolio_id IS NOT DISTINCT FROM tot.portfolio_id AND raw.calculation_date = tot.calculation_date
"""

# Trailing VaR on every complete date: 252 returns (parametric), 500 (historical).
TRAILING_VAR_SQL = f"""
WITH pr AS ({PORTFOLIO_RETURNS_SQL}),
w AS (
  SELECT portfolio_id, price_date,
         count(*) OVER p252 AS n252, avg(portfolio_return) OVER p252 AS m, stddev_samp(portfolio_return) OVER p252 AS s,
         count(*) OVER p500 AS n500, list_sort(list(portfolio_return) OVER p500) AS xs
  FROM pr
  WINDOW p252 AS (PARTITION BY portfolio_id ORDER BY price_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW),
         p500 AS (PARTITION BY portfolio_id ORDER BY price_date ROWS BETWEEN 499 PRECEDING AND CURRENT ROW)
), par AS (
  SELECT portfolio_id, price_date AS calculation_date, 'parametric' AS method, CAST(252 AS BIGINT) AS n_obs,
         {_Z99} * s * 1.0 - m * 1.0 AS loss, s * 1.0 * {_PHI99} / (1.0 - 0.99) AS es, m
  FROM w WHERE n252 = 252
), his AS (
  SELECT portfolio_id, price_date AS calculation_date, xs,
         xs[CAST(greatest(0, least(floor((1.0 - 0.99) * 500.0), 499)) AS BIGINT) + 1] AS xk,
         CAST(greatest(0, least(floor((1.0 - 0.99) * 500.0), 499)) AS BIGINT) AS k
  FROM w WHERE n500 = 500
)
SELECT portfolio_id, calculation_date, method, n_obs,
       {_r('abs(loss * 1000000.0)', 2)} AS var_usd, {_r('abs(loss) * 100.0', 4)} AS var_pct,
       {_r('abs((m * 1.0 + es) * 1000000.0)', 2)} AS cvar_usd, CAST(NULL AS BIGINT) AS breaches_last_year,
       {_r('(1.0 - 0.99) * 252.0 / 1.0', 1)} AS expected_breaches
FROM par
UNION ALL
SELECT portfolio_id, calculation_date, 'historical_simulation', CAST(500 AS BIGINT),
       {_r('abs(xk * 1000000.0)', 2)}, {_r('abs(xk) * 100.0', 4)},
       {_r('abs(list_avg(list_slice(xs, 1, k + 1))) * 1000000.0', 2)},
       CAST(len(list_filter(xs, lambda x: x < xk)) AS BIGINT),
       {_r('(1.0 - 0.99) * 500.0', 1)}
FROM his
"""

# Actual against expected breaches for every trailing VaR row, newest first.
VAR_BREACH_HISTORY_SQL = f"""
SELECT portfolio_id, calculation_date, method, 0.99 AS confidence_level, var_usd, cvar_usd, breaches_last_year,
       expected_breaches,
       CASE WHEN breaches_last_year IS NOT NULL AND expected_breaches <> 0
            THEN {_r('CAST(breaches_last_year AS DOUBLE) / expected_breaches', 2)} END AS breach_ratio
FROM ({TRAILING_VAR_SQL}) t
ORDER BY calculation_date DESC, method, portfolio_id
"""

# Trailing parametric VaR tested against the next complete date's return.
VAR_BACKTEST_SQL = f"""
WITH pr AS (
  SELECT portfolio_id, price_date AS calculation_date,
         lead(portfolio_return) OVER (PARTITION BY portfolio_id ORDER BY price_date) AS nxt
  FROM ({PORTFOLIO_RETURNS_SQL}) p
), t AS (SELECT * FROM ({TRAILING_VAR_SQL}) x WHERE method = 'parametric')
SELECT t.portfolio_id, count(*) AS n_tests, count(*) FILTER (WHERE pr.nxt * 1000000.0 < -t.var_usd) AS exceptions,
       (1.0 - 0.99) * CAST(count(*) AS DOUBLE) AS expected_exceptions,
       CAST(count(*) FILTER (WHERE pr.nxt * 1000000.0 < -t.var_usd) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS exception_rate
FROM t JOIN pr USING (portfolio_id, calculation_date)
WHERE pr.nxt IS NOT NULL
GROUP BY t.portfolio_id
"""

# Row counts of the four bronze tables: the raw feeds, every row kept.
BRONZE_INGEST_SQL = """
SELECT 'commodity_prices' AS table_name, count(*) AS row_count FROM commodity_quotes
UNION ALL SELECT 'fx_rates', count(*) FROM fx_quotes
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'desk_contracts', count(*) FROM desk_trades
"""

# Row counts of the three silver tables.
SILVER_TRANSFORM_SQL = f"""
SELECT 'prices_cleaned' AS table_name, count(*) AS row_count FROM ({CLEAN_PRICES_SQL}) a
UNION ALL SELECT 'fx_rates', count(*) FROM ({CLEAN_FX_RATES_SQL}) b
UNION ALL SELECT 'contracts_cleaned', count(*) FROM ({ENRICH_CONTRACTS_SQL}) c
"""

# Per counterparty: month-ends with calls, called rows, first/last call date, worst called P&L.
MARGIN_CALL_HISTORY_SQL = f"""
SELECT min(c.counterparty) AS counterparty, count(DISTINCT h.calculation_date) AS months_with_calls,
       count(*) AS called_rows, min(h.calculation_date) AS first_call_date, max(h.calculation_date) AS last_call_date,
       min(h.unrealized_pnl_usd) AS worst_call_pnl_usd
FROM ({MARGIN_HISTORY_SQL}) h JOIN ({CLEAN_CONTRACTS_SQL}) c USING (contract_id)
WHERE h.margin_call_triggered
GROUP BY lower(c.counterparty)
"""

CALENDAR_VOLATILITY_SQL = f"""
SELECT commodity, price_date, count(daily_return) OVER w AS n_returns, stddev_samp(daily_return) OVER w AS volatility,
       stddev_samp(daily_return) OVER w * sqrt(252) AS annualized_vol
FROM ({DAILY_RETURNS_SQL}) r
WINDOW w AS (PARTITION BY commodity ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

_PER_TONNE = f"price_usd * CASE WHEN coalesce(lower({_trim('unit')}), '') = 'usd/kg' THEN 1000 ELSE 1 END"

SOURCE_PRICE_DIFFERENCES_SQL = f"""
WITH q AS (
  SELECT commodity, price_date, source, {_PER_TONNE} AS price
  FROM (SELECT {_code('commodity')} AS commodity, {_date('price_date')} AS price_date, price_usd, unit, price_id,
               coalesce(source, 'LME') AS source, ingestion_ts FROM commodity_quotes) v
  WHERE commodity IS NOT NULL AND price_date IS NOT NULL AND {_positive('price_usd')}
  QUALIFY row_number() OVER (PARTITION BY commodity, price_date, source ORDER BY ingestion_ts, price_id, price_usd, {_PER_TONNE}) = 1
), days AS (
  SELECT DISTINCT p.commodity, p.source, q.price_date
  FROM (SELECT DISTINCT commodity, source FROM q WHERE source <> 'LME') p
  JOIN q ON q.commodity = p.commodity AND q.source IN ('LME', p.source)
)
SELECT d.commodity, d.source, d.price_date,
       CASE WHEN l.price IS NULL THEN 'source' WHEN o.price IS NULL THEN 'lme' ELSE 'both' END AS quoted_by,
       l.price AS lme_price_usd, o.price AS source_price_usd, 100 * (o.price - l.price) / l.price AS difference_pct
FROM days d
LEFT JOIN q l ON l.commodity = d.commodity AND l.price_date = d.price_date AND l.source = 'LME'
LEFT JOIN q o ON o.commodity = d.commodity AND o.price_date = d.price_date AND o.source = d.source
"""

# Every day of every contract's life, one by one.
FIRST_MARGIN_CALLS_SQL = f"""
WITH c AS (
  SELECT k.*, coalesce(f.rate_to_usd, 1.0) AS fx, coalesce(nullif(k.margin_pct, 0.0), s.base_rate) AS base, s.buffer_rate
  FROM ({CLEAN_CONTRACTS_SQL}) k JOIN ({NORMALIZE_FX_SQL}) f USING (contract_id) JOIN {_SCHEDULE} ON s.commodity = k.commodity
), calls AS (
  SELECT contract_id, p.price_date, p.price_usd,
         (p.price_usd - coalesce(nullif(strike_price_usd, 0.0), p.price_usd)) * notional_volume_tonnes * fx AS pnl
  FROM c JOIN ({CLEAN_PRICES_SQL}) p ON p.commodity = c.commodity AND p.price_date <= DATE '2026-12-31'
                                    AND p.price_date BETWEEN c.contract_date AND c.maturity_date
  WHERE pnl < -0.05 * (notional_volume_tonnes * p.price_usd * base + notional_volume_tonnes * p.price_usd * buffer_rate)
  QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY p.price_date) = 1
)
SELECT c.contract_id, c.commodity, price_date AS first_call_date, price_usd AS call_price_usd, {_r('pnl', 2)} AS call_pnl_usd,
       date_diff('day', c.contract_date, price_date) AS days_to_call
FROM c LEFT JOIN calls USING (contract_id)
"""

# Every day of every contract's life, one by one.
COUNTERPARTY_PEAK_EXPOSURE_SQL = f"""
WITH c AS (
  SELECT lower({_trim('counterparty')}) AS cp, {_trim('counterparty')} AS spelling, contract_date, maturity_date, CAST(notional_usd AS DECIMAL(38, 2)) AS notional
  FROM ({CLEAN_CONTRACTS_SQL}) b JOIN (SELECT contract_id, notional_usd FROM ({CONTRACT_MARGINS_SQL}) m) USING (contract_id)
), days AS (
  SELECT cp, day, sum(notional) AS notional, count(*) AS live
  FROM (SELECT cp, notional, unnest(generate_series(contract_date::TIMESTAMP, maturity_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM c) d
  GROUP BY cp, day
)
SELECT s.counterparty, d.day AS peak_date, CAST(d.notional AS DOUBLE) AS peak_notional_usd, d.live AS peak_contracts
FROM (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY cp ORDER BY notional DESC, day) = 1) d
JOIN (SELECT cp, min(spelling) AS counterparty FROM c GROUP BY cp) s USING (cp)
"""

CONTRACT_PERCENTILES_SQL = f"""
SELECT contract_id, notional_usd, rank() OVER (ORDER BY notional_usd DESC) AS size_rank, percent_rank() OVER (ORDER BY notional_usd) AS percentile,
       CASE WHEN sum(n) OVER () <> 0 THEN 100 * CAST(sum(n) OVER (ORDER BY notional_usd DESC) AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) END AS cumulative_share_pct
FROM (SELECT *, CAST(notional_usd AS DECIMAL(38, 2)) AS n FROM ({CONTRACT_MARGINS_SQL}) m) x
"""

MARGIN_RATE_BACKTEST_SQL = f"""
WITH p AS (
  SELECT commodity, {_PER_TONNE} AS price, row_number() OVER (PARTITION BY commodity ORDER BY price_date) AS i FROM ({CLEAN_PRICES_SQL}) c
), f AS (
  SELECT a.commodity, h.h, 1 - b.price / a.price AS fall, s.base_rate + s.buffer_rate AS rate
  FROM p a CROSS JOIN (VALUES (1), (5), (10)) h(h) LEFT JOIN p b ON b.commodity = a.commodity AND b.i = a.i + h.h
  JOIN {_SCHEDULE} ON s.commodity = a.commodity
)
SELECT commodity, h AS holding_days, count(fall) AS n_periods, rate AS schedule_rate, count(*) FILTER (WHERE fall > rate) AS uncovered,
       max(fall) AS worst_fall,
       (list_sort(list(fall) FILTER (WHERE fall IS NOT NULL), 'DESC'))[1 + least(floor((1 - 0.99) * count(fall)), count(fall) - 1)::INT] AS covering_rate
FROM f GROUP BY commodity, h, rate
"""

_MONTH_ENDS = """
SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS d
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS m)
"""

_CENTS = "CAST(coalesce(sum(CAST({0} AS DECIMAL(38, 2))), 0) AS DOUBLE)"

# Each contract's values at one month-end are joined to those at the next.
PNL_ATTRIBUTION_SQL = f"""
WITH c AS ({CLEAN_CONTRACTS_SQL}), p AS ({CLEAN_PRICES_SQL}), f AS ({CLEAN_FX_RATES_SQL}), d AS ({_MONTH_ENDS}),
live AS (SELECT c.*, d.d FROM c JOIN d ON c.contract_date <= d.d AND d.d <= c.maturity_date),
fx AS (SELECT currency, d, arg_max(rate_to_usd, price_date) AS rate FROM f JOIN d ON price_date <= d GROUP BY ALL),
px AS (SELECT commodity, d, arg_max(price_usd, price_date) AS price FROM p JOIN d ON price_date <= d GROUP BY ALL),
m AS (
  SELECT contract_id, portfolio_id, live.d, coalesce(rate, 1.0) AS rate,
         (coalesce(price, 0.0) - coalesce(nullif(strike_price_usd, 0.0), price, 0.0)) * notional_volume_tonnes AS mtm
  FROM live LEFT JOIN px ON px.commodity = live.commodity AND px.d = live.d LEFT JOIN fx ON fx.currency = live.currency AND fx.d = live.d
), v AS (SELECT *, {_r('(mtm * rate)', 2)} AS pnl FROM m),
pairs AS (
  SELECT coalesce(a.portfolio_id, b.portfolio_id) AS portfolio_id, coalesce(b.d, a.next_d) AS d, a.pnl AS opening, b.pnl AS closing,
         {_r('(b.mtm * (b.rate - a.rate))', 2)} AS by_rate
  FROM (SELECT *, CAST(last_day(d + INTERVAL 1 MONTH) AS DATE) AS next_d FROM v) a FULL JOIN v b ON a.contract_id = b.contract_id AND a.next_d = b.d
)
SELECT portfolio_id, d AS calculation_date, {_CENTS.format('opening')} AS opening_pnl_usd,
       {_CENTS.format('CASE WHEN closing IS NULL THEN -opening END')} AS matured_pnl_usd,
       {_CENTS.format('CASE WHEN opening IS NULL THEN closing END')} AS new_pnl_usd,
       {_CENTS.format('closing - opening - by_rate')} AS price_effect_usd,
       {_CENTS.format('by_rate')} AS fx_effect_usd, {_CENTS.format('closing')} AS closing_pnl_usd
FROM pairs WHERE d BETWEEN DATE '2025-02-28' AND DATE '2026-12-31' GROUP BY ALL
"""


def _margins_known(arrived: str) -> str:
    """Month-end margins from the raw rows that meet ``arrived``, cleaned anew for each month-end ``d``."""
    return f"""
SELECT contract_id, c.portfolio_id, c.d, {_r('required', 2)} AS required, pnl < -0.05 * required AS called FROM (
  SELECT c.*, q * coalesce(price, 0.0) * coalesce(nullif(margin_pct, 0.0), s.base_rate) + q * coalesce(price, 0.0) * s.buffer_rate AS required,
         (coalesce(price, 0.0) - coalesce(nullif(strike_price_usd, 0.0), price, 0.0)) * q * coalesce(rate, 1.0) AS pnl
  FROM (SELECT *, notional_volume_tonnes AS q FROM ({VALIDATE_CONTRACTS_SQL}) r JOIN ({_MONTH_ENDS}) d ON {arrived} WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY d, contract_id ORDER BY ingestion_ts, notional_volume_tonnes, margin_pct NULLS LAST, strike_price_usd NULLS LAST) = 1) c
  LEFT JOIN (SELECT commodity, d, arg_max(price_usd, price_date) AS price FROM (
      SELECT * FROM ({VALIDATE_PRICES_SQL}) r JOIN ({_MONTH_ENDS}) d ON {arrived} AND price_date <= d WHERE is_valid
      QUALIFY row_number() OVER (PARTITION BY d, commodity, price_date ORDER BY ingestion_ts, price_id, price_usd) = 1) GROUP BY ALL) p
    ON p.commodity = c.commodity AND p.d = c.d
  LEFT JOIN (SELECT currency, d, arg_max(rate_to_usd, price_date) AS rate FROM (
      SELECT * FROM (SELECT * REPLACE (upper({_trim('currency')}) AS currency, {_date('price_date')} AS price_date) FROM fx_quotes) r
      JOIN ({_MONTH_ENDS}) d ON {arrived} AND price_date <= d WHERE {_positive('rate_to_usd')}
      QUALIFY row_number() OVER (PARTITION BY d, currency, price_date ORDER BY ingestion_ts, fx_id, rate_to_usd) = 1) GROUP BY ALL) f
    ON f.currency = c.currency AND f.d = c.d
  JOIN {_SCHEDULE} ON s.commodity = c.commodity
  WHERE contract_date <= c.d AND c.d <= maturity_date
) c
"""


MARGIN_RESTATEMENTS_SQL = f"""
SELECT n.portfolio_id, n.d AS calculation_date, count(t.contract_id) AS contracts_then, count(*) AS contracts_now,
       {_CENTS.format('t.required')} AS margin_required_then_usd, {_CENTS.format('n.required')} AS margin_required_now_usd,
       count(*) FILTER (WHERE t.called) AS margin_calls_then, count(*) FILTER (WHERE n.called) AS margin_calls_now
FROM ({_margins_known('true')}) n LEFT JOIN ({_margins_known("ingestion_ts < CAST(d + INTERVAL 1 DAY AS TIMESTAMP)")}) t USING (contract_id, d)
GROUP BY ALL
"""


ORACLE_SQL: dict[str, str] = {
    "clean_prices": CLEAN_PRICES_SQL,
    "clean_fx_rates": CLEAN_FX_RATES_SQL,
    "clean_contracts": CLEAN_CONTRACTS_SQL,
    "enrich_contracts": ENRICH_CONTRACTS_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "commodity_var": COMMODITY_VAR_SQL,
    "contracts_by_worst_case": CONTRACTS_BY_WORST_CASE_SQL,
    "var_by_commodity": VAR_BY_COMMODITY_SQL,
    "book_by_commodity": BOOK_BY_COMMODITY_SQL,
    "commodity_volatility": COMMODITY_VOLATILITY_SQL,
    "max_drawdown": MAX_DRAWDOWN_SQL,
    "volatility_summary": VOLATILITY_SUMMARY_SQL,
    "market_snapshot": MARKET_SNAPSHOT_SQL,
    "fx_summary": FX_SUMMARY_SQL,
    "portfolio_returns": PORTFOLIO_RETURNS_SQL,
    "parametric_var": PARAMETRIC_VAR_SQL,
    "historical_var": HISTORICAL_VAR_SQL,
    "contract_margins": CONTRACT_MARGINS_SQL,
    "margin_summary": MARGIN_SUMMARY_SQL,
    "pnl_by_commodity": PNL_BY_COMMODITY_SQL,
    "top_contracts": TOP_CONTRACTS_SQL,
    "counterparty_margin_calls": COUNTERPARTY_MARGIN_CALLS_SQL,
    "normalize_fx": NORMALIZE_FX_SQL,
    "return_covariance": RETURN_COVARIANCE_SQL,
    "validate_prices": VALIDATE_PRICES_SQL,
    "validate_contracts": VALIDATE_CONTRACTS_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "series_completeness": SERIES_COMPLETENESS_SQL,
    "horizon_returns": HORIZON_RETURNS_SQL,
    "component_var": COMPONENT_VAR_SQL,
    "exposure_summary": EXPOSURE_SUMMARY_SQL,
    "counterparty_exposure": COUNTERPARTY_EXPOSURE_SQL,
    "margin_call_alerts": MARGIN_CALL_ALERTS_SQL,
    "var_summary": VAR_SUMMARY_SQL,
    "fx_daily_fill": FX_DAILY_FILL_SQL,
    "risk_metrics": RISK_METRICS_SQL,
    "contract_worst_case": CONTRACT_WORST_CASE_SQL,
    "ingest_contracts": INGEST_CONTRACTS_SQL,
    "margin_history": MARGIN_HISTORY_SQL,
    "trailing_var": TRAILING_VAR_SQL,
    "var_breach_history": VAR_BREACH_HISTORY_SQL,
    "var_backtest": VAR_BACKTEST_SQL,
    "bronze_ingest": BRONZE_INGEST_SQL,
    "silver_transform": SILVER_TRANSFORM_SQL,
    "margin_call_history": MARGIN_CALL_HISTORY_SQL,
    "calendar_volatility": CALENDAR_VOLATILITY_SQL,
    "source_price_differences": SOURCE_PRICE_DIFFERENCES_SQL,
    "first_margin_calls": FIRST_MARGIN_CALLS_SQL,
    "counterparty_peak_exposure": COUNTERPARTY_PEAK_EXPOSURE_SQL,
    "contract_percentiles": CONTRACT_PERCENTILES_SQL,
    "margin_rate_backtest": MARGIN_RATE_BACKTEST_SQL,
    "pnl_attribution": PNL_ATTRIBUTION_SQL,
    "margin_restatements": MARGIN_RESTATEMENTS_SQL,
}
