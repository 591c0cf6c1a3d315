"""Jobs that clean, repair and publish the customer table."""
