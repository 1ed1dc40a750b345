"""Forecasting models fitted from statistics that Spark aggregates over all windows."""
