"""Output writers. Each either publishes a complete output or leaves the previous one unchanged."""
