"""Apply new releases and corrections to stored tables and track their revision history."""
