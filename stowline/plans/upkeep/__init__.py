"""Maintenance jobs for a populated target: subsequent exports, the feed, monthly billing and repairs."""
