"""Rankings, dashboard metrics, time series and cross-feed comparisons."""
