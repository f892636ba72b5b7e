"""Area-level demand and supply jobs, with their SQL definitions."""
