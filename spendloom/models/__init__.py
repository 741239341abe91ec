"""Models fitted on the spending data: price effects, forecasts, imputation, clustering and anomaly scores."""
