"""Training, tuning, inference and explainability for the three models."""
