"""Data quality audits and repairs for address data."""
