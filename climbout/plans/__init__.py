"""Jobs grouped by domain. Each domain's ``jobs`` module connects its DataFrame transformations to tables."""
