"""Sinks for append-only tables, CSV exports and transactional tables."""
