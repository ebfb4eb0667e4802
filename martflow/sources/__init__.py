"""Data sources and storage: declared source tables, folder readers and warehouse tables."""
