"""Business reports on the curated customer data."""
