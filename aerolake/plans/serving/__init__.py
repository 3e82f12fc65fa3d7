"""Serving layer over the marts: dashboard panels, common queries and read-only SQL."""
