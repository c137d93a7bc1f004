"""Data sources and sinks: input files, the web and warehouse tables."""
