"""Build the daily metrics panel from delivered rows: parsing, cleaning, eligibility and metrics."""
