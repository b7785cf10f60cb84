"""Column names of the study tables and their canonical order."""

# The twelve measures of a quote bar, in the order the study packs them into a
# feature vector: four prices, volume, then seven market-wide indicators.
MEASURES = [
    "Open", "High", "Low", "Close", "Volume",
    "InterestRate", "ExchangeRate", "VIX", "Gold", "Oil", "TEDSpread", "EFFR",
]

# The regression target is the closing price; its inputs are the other eleven.
CLOSE = "Close"
REGRESSION_FEATURES = [c for c in MEASURES if c != CLOSE]

PRICES = ["Open", "High", "Low", "Close"]

# Supplied direction label: 0 = DOWN, 1 = UP.
LABEL = "LABEL"
CLASS_NAMES = {0: "DOWN", 1: "UP"}

# Numeric columns of the study table that the profile and network cover.
PROFILE_COLUMNS = MEASURES + [LABEL]

QUOTE_COLUMNS = [
    "obs_id", "ticker", "bar_ts", *MEASURES, LABEL, "loaded_at", "source_file",
]
