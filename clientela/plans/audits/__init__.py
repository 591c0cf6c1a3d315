"""Data quality audits of the customer export before cleaning."""
