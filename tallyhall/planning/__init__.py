"""Load budgets and forecasts, and compare them across runs and against actuals."""
