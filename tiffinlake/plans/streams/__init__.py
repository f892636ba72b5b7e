"""Jobs that replay the feeds through the streaming queries, with their SQL definitions."""
