"""Sinks that export results."""
