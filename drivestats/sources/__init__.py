"""Sources and sinks: curated files, landed readings, document collections
and single-file exports."""
