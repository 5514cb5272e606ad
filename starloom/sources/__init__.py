"""Sources, layers and sinks: declared table specifications, readers, the audit log and layer publishing."""
