"""Data quality audits of stored incidents, delivered files and reporting delays."""
