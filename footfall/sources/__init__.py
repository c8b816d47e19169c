"""Data sources and sinks: topics, export files, the archive and keyed views."""
