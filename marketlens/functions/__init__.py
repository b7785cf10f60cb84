"""Column expressions shared by the operators; all run inside the JVM."""

from marketlens.functions.expressions import (
    feature_array,
    finite,
    hash_split,
    l1_normalized,
    round_half_up,
    squared_distance,
    ticker_key,
    unit_hash,
    utc_date,
)
