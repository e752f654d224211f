"""functions of vitalframe."""
