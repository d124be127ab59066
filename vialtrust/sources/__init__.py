"""Sources and sinks: landed tables, raw CSV lines, and the layer writers."""
