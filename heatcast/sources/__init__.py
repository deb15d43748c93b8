"""Readers for the landed tables and parsers for their raw payloads."""
