"""plans of vitalframe."""
