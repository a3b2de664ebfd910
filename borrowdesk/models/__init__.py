"""Fitted models of borrow behaviour: forecasts, regressions, regimes, comparables and anomalies."""
