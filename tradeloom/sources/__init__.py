"""Data sources and sinks: input directories, scratch storage, warehouse tables and text files."""
