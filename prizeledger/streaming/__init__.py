"""Structured Streaming jobs that keep tables current as results and corrections arrive."""
