"""Film catalog jobs, composed from operators, sources and sinks."""
