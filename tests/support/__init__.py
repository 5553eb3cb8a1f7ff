"""Shared test data and independent reference implementations."""
