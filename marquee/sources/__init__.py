"""Sources and sinks: CSV scans, the landing folder, the snapshot store and JSON lines."""
