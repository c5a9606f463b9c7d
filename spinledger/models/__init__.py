"""Models trained on purchase histories with Spark. They use the same interface as reports.

Forecasts are made as of a ``cutoff`` date and use only data from before it. With a cutoff in the
past, the actual outcome is returned alongside the forecast for backtesting.
"""
