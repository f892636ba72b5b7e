"""GPS feed jobs, with their SQL definitions."""
