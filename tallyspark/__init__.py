"""tallyspark: product-analytics operators on Spark DataFrames.

Channel and cohort reporting, activation funnels, retention and churn curves,
conversion lift, data-quality checks, dataset profiling, KPI tracking,
hypothesis tests and feature ranking, each written as a DataFrame-to-DataFrame
function over Spark's own expressions.
"""

from .config import DEFAULT_REPORT, ReportConfig

__all__ = ["ReportConfig", "DEFAULT_REPORT"]
