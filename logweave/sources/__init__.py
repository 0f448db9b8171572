"""Sources and sinks: table readers, the broker stream, envelopes and landing files."""
