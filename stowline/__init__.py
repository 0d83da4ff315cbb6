"""Spark jobs that migrate flat self-storage exports into five related tables and maintain those tables."""
