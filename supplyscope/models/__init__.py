"""Model training and scoring: regression, classification, forecasting, anomalies."""
