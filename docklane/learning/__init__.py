"""Models trained on warehouse data: forecasting, risk scoring, effect estimation and clustering."""
