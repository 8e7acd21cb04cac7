"""Raw-line parsers and table sinks."""
