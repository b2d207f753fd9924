"""The churn model: features, fitting, scoring, evaluation and storage."""
