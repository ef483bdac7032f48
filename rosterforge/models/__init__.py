"""Models for entity resolution, relationship imputation, column mapping and file anomaly detection."""
