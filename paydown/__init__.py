"""Mortgage prepayment analytics on Spark: from raw loan files to pool speeds and a backtest."""

__version__ = "0.1.0"
