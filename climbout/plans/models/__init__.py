"""Models built on the fact tables: trends, seasonality, interpolation, forecasts and clustering."""
