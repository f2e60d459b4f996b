"""DataFrame-to-DataFrame stages of the forecasting backtest."""
