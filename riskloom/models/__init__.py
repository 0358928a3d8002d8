"""Risk model training, persistence, scoring and explainability."""
