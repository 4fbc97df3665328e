"""Readers and writers: CSV, JSON, HTML tables, paged services, landed tables."""
