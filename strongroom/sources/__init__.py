"""Data sources and sinks: delivered files, warehouse tables and the shared scratch folder."""
