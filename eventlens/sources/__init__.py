"""Readers for the raw event tables and parsers for raw text lines."""
