"""hiercast: hierarchical retail forecasting and backtesting as Spark jobs.

The package turns wide daily unit-sales extracts into long revenue panels,
sums them to every node of a product x location hierarchy, cuts
rolling-origin backtest folds, forecasts every node with statistical models
and scores the forecasts.  Every stage is a function from DataFrames to a
lazy DataFrame, so Catalyst plans the whole backtest as one job.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "models"]
