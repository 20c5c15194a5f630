"""Data quality checks for the star schema, and audits for diagnosing failures."""
