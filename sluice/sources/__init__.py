"""Topics as tables: reading topic dumps with a declared schema, starting positions, file-topic sinks."""
