"""Regressors for encoded features, with cross-validation and hyperparameter tuning utilities."""
