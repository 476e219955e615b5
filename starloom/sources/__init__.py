"""Sources and sinks: declared source schemas, typed reads and the
versioned warehouse tables."""
