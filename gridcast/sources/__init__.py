"""Sources and sinks: landed tables, CSV copies, versioned tables, snapshots."""
