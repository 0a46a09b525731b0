"""Sources and sinks: the stored tables, delimited files, word partials and predictions."""
