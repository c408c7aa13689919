"""Data quality checks. They report issues without modifying data or failing the pipeline."""
