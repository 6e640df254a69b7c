"""Models for forecasting, clustering, conditional volatility and anomaly scoring."""
