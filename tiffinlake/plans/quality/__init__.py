"""Jobs that validate and profile the feeds, with their SQL definitions."""
