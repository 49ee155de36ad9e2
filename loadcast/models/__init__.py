"""Load forecasting models: stored tree ensembles, Spark ML regressors, training and selection."""
