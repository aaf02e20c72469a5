"""Data sources and sinks: servers, logs, folders, archives and the stored corpus."""
