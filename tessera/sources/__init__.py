"""Sources and sinks: declared-schema readers, file snapshots, JSON/CSV round trips and table stores."""
