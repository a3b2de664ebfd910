"""Data quality audits for the feed and derived datasets. They report issues without modifying data."""
