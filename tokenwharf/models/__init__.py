"""Models trained on transfers: spam classification, segmentation, forecasting and anomaly detection."""
