"""Reusable distributed operators: ordered prefixes, intervals, checks and table changes."""
