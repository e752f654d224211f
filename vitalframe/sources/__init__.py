"""sources of vitalframe."""
