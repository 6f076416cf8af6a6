"""Readers and writers for input tables, raw JSON dumps and the tables that jobs maintain."""
