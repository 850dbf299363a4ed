"""Column expressions and the small numeric routines that run inside tasks."""
