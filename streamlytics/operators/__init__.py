"""Routing, rolling per-key aggregates, event-time windows, lateness and alerts."""
