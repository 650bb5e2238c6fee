"""ML models for fraud scoring and explanations, anomaly scoring, user clustering and forecasts."""
