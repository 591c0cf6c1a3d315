"""Jobs that process customer updates received after the initial export."""
