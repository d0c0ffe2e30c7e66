"""Readers for the standard tables, directory listings and .xlsx workbooks."""
