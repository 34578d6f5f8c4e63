"""Names of the statements, metrics and model features."""

# The four statement pages of a company.
STATEMENTS = (
    "financial-statements",
    "balance-sheet",
    "cash-flow-statement",
    "financial-ratios",
)

# Metrics in the report store, ordered by statement. Amounts and share counts are in millions.
METRICS = (
    "revenue",
    "grossprofit",
    "operatingincome",
    "netincome",
    "ebitda",
    "sharesoutstanding",
    "epsearningspershare",
    "cashonhand",
    "totalcurrentassets",
    "totalassets",
    "totalcurrentliabilities",
    "longtermdebt",
    "totalliabilities",
    "shareholderequity",
    "cashflowfromoperatingactivities",
    "cashflowfrominvestingactivities",
    "currentratio",
    "debtequityratio",
    "grossmargin",
    "operatingmargin",
    "netprofitmargin",
    "roereturnonequity",
    "roareturnonassets",
    "roireturnoninvestment",
    "bookvaluepershare",
    "operatingcashflowpershare",
    "freecashflowpershare",
)

VALUATION_FEATURES = (
    "market_cap",
    "trailing_pe",
    "price_sales",
    "price_book",
    "ev_revenue",
    "ev_ebitda",
    "revenue_per_share",
)

# Metrics used as features without transformation.
LEVEL_FEATURES = (
    "grossmargin",
    "netprofitmargin",
    "operatingmargin",
    "roareturnonassets",
    "roereturnonequity",
    "roireturnoninvestment",
    "epsearningspershare",
    "cashonhand",
    "totalliabilities",
    "debtequityratio",
    "currentratio",
    "bookvaluepershare",
    "operatingcashflowpershare",
    "freecashflowpershare",
)

# Metrics with quarter-over-quarter and year-over-year growth features.
QUARTERLY_GROWTH_METRICS = (
    "revenue",
    "epsearningspershare",
    "debtequityratio",
    "currentratio",
    "bookvaluepershare",
    "operatingcashflowpershare",
    "freecashflowpershare",
    "sharesoutstanding",
)
YEARLY_GROWTH_METRICS = (
    *QUARTERLY_GROWTH_METRICS,
    "grossmargin",
    "netprofitmargin",
    "cashonhand",
    "totalliabilities",
)

# Moving average window sizes in trading days, and the column pairs that the trend flags compare.
MOVING_AVERAGES = {"ma15": 15, "ma50": 50, "ma200": 200}
TREND_FLAGS = {
    "close_above_ma15": ("close", "ma15"),
    "close_above_ma50": ("close", "ma50"),
    "close_above_ma200": ("close", "ma200"),
    "ma15_above_ma50": ("ma15", "ma50"),
    "ma50_above_ma200": ("ma50", "ma200"),
}

FEATURES = (
    *VALUATION_FEATURES,
    *LEVEL_FEATURES,
    *(f"{metric}_qoq" for metric in QUARTERLY_GROWTH_METRICS),
    *(f"{metric}_yoy" for metric in YEARLY_GROWTH_METRICS),
    *TREND_FLAGS,
    "graham_to_price",
)

# Model targets: forward returns over the next four reports. Not yet known for recent rows.
OUTCOMES = ("fwd_return", "index_fwd_return")

KEYSTATS_COLUMNS = (
    "date",
    "year",
    "quarter",
    "ticker",
    "close",
    "fwd_return",
    "index_close",
    "index_fwd_return",
    *FEATURES,
)

# Hand-picked feature sets.
BACKTEST_FEATURES = (
    "debtequityratio",
    "price_book",
    "revenue_per_share",
    "currentratio",
    "cashonhand",
    "bookvaluepershare",
    "totalliabilities",
    "market_cap",
)
SELECTION_FEATURES = (
    "debtequityratio",
    "cashonhand_yoy",
    "grossmargin",
    "price_book",
    "revenue_per_share",
    "currentratio",
    "cashonhand",
    "totalliabilities",
    "bookvaluepershare",
)
INTUITIVE_FEATURES = (
    "debtequityratio",
    "price_book",
    "revenue_yoy",
    "currentratio",
    "cashonhand",
    "bookvaluepershare",
    "grossmargin",
    "netprofitmargin",
    "market_cap",
    "roereturnonequity",
    "ev_ebitda",
    "price_sales",
)
FEATURE_PRESETS = {
    "all": FEATURES,
    "backtest": BACKTEST_FEATURES,
    "selection": SELECTION_FEATURES,
    "intuitive": INTUITIVE_FEATURES,
}
