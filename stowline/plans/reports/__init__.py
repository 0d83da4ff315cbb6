"""Business reports on the five target tables."""
