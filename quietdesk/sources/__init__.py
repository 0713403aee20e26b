"""Data sources and sinks: CSV exports, the ticket store and the answer cache."""
