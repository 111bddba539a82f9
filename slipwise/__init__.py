"""slipwise: a Spark-native regulatory report for sports-betting operators.

It loads the operator's client, slip, leg and bet exports, computes each active
client's slip counts by type and status, total stake, average odd and winning
payout in one distributed aggregation, and publishes the result as one ordered,
pipe-delimited text file: for every active client, or for one client under
investigation.  The same figures are available as typed DataFrames, together
with data-quality checks of the exports and leg-level analytics.
"""

__version__ = "0.1.0"
