"""Readers and writers for input tables, outputs, collections, JSON Lines and the catalog."""
