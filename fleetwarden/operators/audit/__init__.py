"""Website audits based on captured HTTP responses."""
