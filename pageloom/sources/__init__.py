"""Readers for the raw tables and file sinks."""
