"""Pure DataFrame transformations. They do not read feeds, write tables or depend on the current time."""
