"""Monitoring of load, check and build jobs based on their polled status responses."""
