"""Constants shared by the pipelines: tracked indicators, score weights and bands."""

from __future__ import annotations

# Indicator code of annual consumer-price inflation (%), the macro input of the risk score.
CPI_CODE = "FP.CPI.TOTL.ZG"

# The five tracked macro indicators and their display names, in the source's own wording.
TRACKED_INDICATORS: dict[str, str] = {
    "FP.CPI.TOTL.ZG": "Inflation, consumer prices (annual %)",
    "NY.GDP.PCAP.CD": "GDP per capita (current USD)",
    "SN.ITK.DEFC.ZS": "Prevalence of undernourishment (% of population)",
    "AG.PRD.FOOD.XD": "Food production index",
    "SP.POP.TOTL": "Population, total",
}

# Risk score: weight of the price trend and of inflation, and the score multipliers.
TREND_WEIGHT = 0.6
INFLATION_WEIGHT = 0.4
TREND_MULTIPLIER = 500  # a 20% rise over the baseline saturates the trend score
INFLATION_MULTIPLIER = 5  # 20% annual inflation saturates the inflation score
BASELINE_ROWS = 3  # trailing rows in the price baseline

# Risk level bands on the rounded risk score: [0,25) low, [25,50) medium, [50,75) high, [75,100] critical.
LEVEL_BOUNDS = (25, 50, 75)
LEVELS = ("low", "medium", "high", "critical")

# Currency assumed by the direct CSV path when a row names none.
DEFAULT_CURRENCY = "XOF"
# First year kept by the direct CSV path.
CSV_MIN_YEAR = 2020
# Year range of the direct indicator backfill.
DIRECT_START_YEAR = 2000
DIRECT_END_YEAR = 2024

# Raw-table freshness limits (days) and dashboard age bands (hours).
FRESHNESS_WARN_DAYS = 35
FRESHNESS_ERROR_DAYS = 40
AGE_BANDS_HOURS = (36, 72)

# Commodity traffic light: baseline months and thresholds in percent.
TRAFFIC_MONTHS = 4
STRONG_RISE_PCT = 10
MODERATE_RISE_PCT = 5
FALL_PCT = -5

# Map marker radius: score / divisor clamped to [min, max]; default without a score.
RADIUS_DIVISOR = 1.5
RADIUS_MIN = 28
RADIUS_MAX = 55
RADIUS_DEFAULT = 30

# Serving-layer argument limits.
MIN_YEAR = 2000
MAX_YEAR = 2100
