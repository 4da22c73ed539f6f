"""tickstar: a Spark-native warehouse for derivatives tick data.

The package ingests landed ZIP archives of daily tick files, keeps their raw
lines, parses them into typed ticks, generates the calendar, time and
contract dimensions, gives commodities stable surrogate keys and loads a star
schema fact table partitioned by day file.  Analytical reports (bars, VWAP,
spreads, volatility, quality checks, sketches) run on the same ticks.

Every function takes and returns Spark DataFrames; paths and parameters are
arguments, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
