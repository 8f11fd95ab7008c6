"""Data sources and sinks: raw tables, the sync feed, the category lookup and warehouse tables."""
