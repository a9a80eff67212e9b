"""Data sources and sinks: tables, topics, landing files and the document index."""
