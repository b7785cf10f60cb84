"""marketlens: a market-direction study as distributed Spark jobs.

The library turns delivered quote data into a cleaned bar table, profiles it,
builds correlation networks, prepares reproducible model inputs, fits direction
classifiers and closing-price regressors with Spark MLlib, and evaluates
delivered predictions. Every function takes and returns Spark DataFrames; only
model parameters and small aggregates reach the Spark driver.
"""

__version__ = "0.1.0"
