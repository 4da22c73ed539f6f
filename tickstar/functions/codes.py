"""Code lists of the tick feed and of the generated dimensions.

These values define the warehouse's fixed dimensions and must be exactly as
the exchange publishes them.
"""

# Futures delivery-month letters, January to December, and the month names.
MONTH_CODES = ["F", "G", "H", "J", "K", "M", "N", "Q", "U", "V", "X", "Z"]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Message codes of the feed: ask, bid, trade.
ACTIONS = [("A", "Ask"), ("B", "Bid"), ("T", "Traded")]

# Contract types: futures, put option, call option.
CONTRACT_TYPES = [("F", "Futures"), ("P", "Put"), ("C", "Call")]

# Range of the generated calendar and contract-year dimensions.
FIRST_DATE = "2020-01-01"
LAST_DATE = "2030-12-31"
FIRST_YEAR = 2000
LAST_YEAR = 2050
