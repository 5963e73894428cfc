"""Per-series models: trends, forecasts, seasonal clustering and missing-value imputation."""
