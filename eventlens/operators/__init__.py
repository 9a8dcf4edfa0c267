"""Operators: ordered scans, windows, triggers, lateness, joins, patterns, monitors, timers, routing, user functions."""
