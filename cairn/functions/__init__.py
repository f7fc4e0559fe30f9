"""Column-level helpers and small numeric routines."""
