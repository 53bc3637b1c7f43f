"""clickweave: clickstream and log analytics on Spark DataFrames.

Batch reports (sessions, funnels, regional rankings), live ad-click
statistics with a self-updating blacklist, web-log stream parsing,
skew-tolerant joins and aggregates, replay-safe stream tables, and text and
machine-learning jobs, all expressed with the DataFrame / SQL API.
"""

__version__ = "0.1.0"
