"""Readers and writers for input tables, the raw topic, lookup files and the storage layers."""
