"""Data sources and sinks: input tables, the landing zone and the warehouse."""
