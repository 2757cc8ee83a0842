"""Results that break each of the range rules are found, and counted per rule."""

from riskframes.operators.validate import broken_checks, check_results, check_summary

MARGINS = "contract_id string, exposure_contribution_pct double, notional_usd double, mark_to_market_usd double, unrealized_pnl_usd double, margin_required_usd double"


def results(spark, margins, var_rows, metrics):
    return check_results(
        spark.createDataFrame(margins, MARGINS),
        spark.createDataFrame(var_rows, "portfolio_id string, method string, confidence_level double"),
        spark.createDataFrame(metrics, "commodity string, daily_volatility double"),
    )


def test_rows_that_fail_every_rule(spark):
    money = (1.0, 1.0, 1.0, 1.0)
    checks = results(
        spark,
        [("edge", 0.0, *money), ("whole", 100.0, *money), ("over", 100.01, *money), ("under", -0.01, *money), ("none", None, *money), ("gap", 50.0, 1.0, 1.0, None, 1.0)],
        [("P", "parametric", 0.99), ("P", "historical", 0.5), ("Q", "parametric", 1.0), ("R", "parametric", 1.01), ("S", "parametric", None)],
        [("Ni", 0.0), ("Cu", -0.01), ("Fe", None)],
    )
    assert {tuple(r) for r in broken_checks(checks).select("rule", "row_key").collect()} == {
        ("exposure_in_range", "over"), ("exposure_in_range", "under"), ("exposure_in_range", "none"),
        ("margin_present", "gap"),
        ("confidence_in_range", "P|historical"), ("confidence_in_range", "R|parametric"), ("confidence_in_range", "S|parametric"),
        ("volatility_non_negative", "Cu"),
    }
    assert {r.rule: (r.checked_rows, r.failed_rows) for r in check_summary(checks).collect()} == {
        "exposure_in_range": (6, 3), "margin_present": (6, 1), "confidence_in_range": (5, 3), "volatility_non_negative": (2, 1)
    }


def test_every_rule_reports_without_results(spark):
    assert {tuple(r)[1:] for r in check_summary(results(spark, [], [], [])).collect()} == {(0, 0)}
