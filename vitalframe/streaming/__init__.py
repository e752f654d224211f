"""streaming of vitalframe."""
