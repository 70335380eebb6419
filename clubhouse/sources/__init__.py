"""Typed reading and writing of club tables."""
