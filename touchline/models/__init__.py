"""Models trained on the stored data: forecasting, imputation, playing styles and anomaly detection."""
