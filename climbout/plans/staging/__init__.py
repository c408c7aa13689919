"""Load CSV deliveries into staging and profile the data before transformation."""
