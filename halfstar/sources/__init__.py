"""Data sources and sinks: input tables, job outputs and the shared working directory."""
