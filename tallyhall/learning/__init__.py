"""Models for account suggestion, spend forecasting and risk scoring."""
