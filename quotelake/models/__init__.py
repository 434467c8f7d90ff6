"""Models trained on the stored time series: forecasts, clusters, common factors and related tickers."""
