"""Table readers with declared schemas."""
