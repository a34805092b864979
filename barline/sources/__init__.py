"""Readers and writers for the bar store, vendor pulls, ticks, catalog and runs."""
