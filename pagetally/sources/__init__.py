"""Readers for the stored tables and for raw dump files."""
