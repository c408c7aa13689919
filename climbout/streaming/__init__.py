"""Structured Streaming jobs that update warehouse tables as Parquet files arrive in an inbox directory.

Releases revise months from years ago and notices arrive weeks late, so no stream uses a watermark and
late data is never dropped.
"""
