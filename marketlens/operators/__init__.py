"""DataFrame-in, DataFrame-out operators of the market study."""
