"""Names, thresholds and limits of the economic-indicator panel.

The operators take these as parameters; the values below are the defaults
that the project's published marts, reports and studies use.
"""

from __future__ import annotations

# Raw wide panel, as the indicator feed is loaded: measure columns in order.
RAW_MEASURES = [
    "gdp_current_usd",
    "gdp_per_capita_usd",
    "inflation_annual_pct",
    "unemployment_pct",
    "population_total",
]

# Staged vocabulary: raw measure name -> staged name.
STAGED_NAMES = {
    "gdp_current_usd": "gdp_usd",
    "gdp_per_capita_usd": "gdp_per_capita_usd",
    "inflation_annual_pct": "inflation_pct",
    "unemployment_pct": "unemployment_pct",
    "population_total": "population",
}
STAGED_MEASURES = list(STAGED_NAMES.values())

# Batch-module vocabulary: raw measure name -> bounded-panel name.
BOUNDED_NAMES = {
    "gdp_current_usd": "gdp",
    "gdp_per_capita_usd": "gdp_per_capita",
    "inflation_annual_pct": "inflation",
    "unemployment_pct": "unemployment_rate",
    "population_total": "population",
}

# The five core indicators of the feed (friendly names).
CORE_INDICATORS = RAW_MEASURES

# Year window of the bounded panel and of the source range rule.
PANEL_FIRST_YEAR = 2000
PANEL_LAST_YEAR = 2023

# Cohort lists: the comparison cohort and the peer list.
FOCUS_COHORT = "focus"
PEER_COHORT = "peer"

# Performance tiers: labels, and the cut points of the latest score (marts)
# and of the average score (batch module).
TIER_LABELS = ("High Performer", "Mid Performer", "Developing", "Needs Attention")
LATEST_TIER_CUTS = (70.0, 45.0, 20.0)
AVERAGE_TIER_CUTS = (60.0, 40.0, 20.0)

# Report markers per tier, in tier order.
TIER_MARKERS = ("🟢", "🟡", "🟠", "🔴")

# Growth-regime labels, from low to high growth.
REGIME_LABELS = ("Contraction", "Slow Growth", "Moderate Growth", "Strong Growth")

# Notable years in the world trend report.
NOTABLE_YEARS = {2009: "Global Financial Crisis", 2020: "COVID-19 Shock"}
RECOVERY_GROWTH = 7.0
RECOVERY_LABEL = "Exceptional Recovery Year"

# Specification limits (LSL, USL, target) of the capability study.
CAPABILITY_SPECS = {
    "gdp_per_capita_usd": (1000.0, 80000.0, 15000.0),
    "inflation_pct": (-2.0, 10.0, 3.0),
    "unemployment_pct": (0.0, 15.0, 5.0),
}

# Control-chart constants for individuals charts (n = 2 moving range).
D2_CONSTANT = 1.128
D4_CONSTANT = 3.267

# Measures the statistical studies read from the staged panel.
CONTROL_MEASURES = ["gdp_per_capita_usd", "inflation_pct", "unemployment_pct"]
DESCRIPTIVE_MEASURES = ["gdp_per_capita_usd", "inflation_pct", "unemployment_pct", "gdp_usd"]
CORRELATION_MEASURES = ["gdp_per_capita_usd", "gdp_usd", "inflation_pct", "unemployment_pct", "population"]
LOG_SCALED_MEASURES = ["gdp_per_capita_usd", "gdp_usd", "population"]
