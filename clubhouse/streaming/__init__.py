"""Structured Streaming jobs over arriving visits and bookings."""
