"""Computation, storage, refresh and export of the five data marts."""
