"""End-to-end loads composed from sources, operators and sinks."""
