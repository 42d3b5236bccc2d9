"""Readers for the fleet's exported tables, event files and trace files."""
