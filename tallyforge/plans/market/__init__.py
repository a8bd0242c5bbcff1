"""Stock index analytics: trend, risk, valuation versus forward returns, and diversification.

Each market is an independent time series with at most one row per month. Window partition size is
therefore bounded by the number of months, and work is distributed across the cluster by market.
"""
