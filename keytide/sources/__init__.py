"""Sources and sinks: input tables, JSON topics, the message broker and stored results."""
