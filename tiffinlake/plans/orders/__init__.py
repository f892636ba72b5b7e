"""Order and status event jobs, with their SQL definitions."""
