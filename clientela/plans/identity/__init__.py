"""Entity resolution jobs that link records belonging to the same person."""
