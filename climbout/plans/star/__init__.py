"""Build and store the star schema: two dimensions and three fact tables."""
