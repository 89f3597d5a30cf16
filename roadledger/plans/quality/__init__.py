"""Data quality checks for the assumptions that the analyses make about their input."""
