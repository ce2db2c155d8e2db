"""Fitted models: forecasts, per-user predictions, viewer segments and title effects."""
