"""Metrics, reports, histories and series built from the operators."""
