"""Batch jobs, organized by domain.

Each package's modules operate on DataFrames and stores. Its ``queries`` module runs those jobs on a dataset
folder, and its ``sql`` folder holds independent reference queries for the tests.
"""
