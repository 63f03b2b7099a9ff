"""Restart-safe Structured Streaming jobs for landing attempts, visits and forecasts."""
