"""Layer sources and sinks: tables, databases, GIS files, the workspace and reports."""
