"""Statistical models on warehouse data: classification, estimation, clustering and forecasting."""
