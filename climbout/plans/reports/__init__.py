"""Report page tables and the end-to-end pipeline that builds them from CSV files."""
