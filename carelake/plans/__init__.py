"""Curated tables, reports and layer loads built from the operators."""
