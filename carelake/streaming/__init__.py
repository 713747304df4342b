"""Structured Streaming jobs for the lab result and admission feeds."""
