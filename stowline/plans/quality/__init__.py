"""Read-only data quality checks and audits of the exports, the received files and the target tables."""
