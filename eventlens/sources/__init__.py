"""Sources and sinks: table loading, typed parsing with quarantines, file sinks and connectors."""
