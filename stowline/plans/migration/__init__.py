"""Migrate CSV exports through staging and validation into the five target tables."""
