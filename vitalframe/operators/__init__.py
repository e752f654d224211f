"""operators of vitalframe."""
