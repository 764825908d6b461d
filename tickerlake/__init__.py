"""tickerlake: a Spark-native loader and analytics layer for daily market prices.

The library turns landed vendor bars, member-list pages and company profiles into
stored price, indicator and company tables, keeps an audit trail of job runs and
errors, and reports on data quality. Every operator is a lazy DataFrame
transformation; reads and writes sit at the edges (``sources`` and ``storage``),
and the jobs that write tables live in ``plans`` and ``streaming``.
"""

__all__ = ["schemas", "session", "storage"]
