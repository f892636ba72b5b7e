"""Customer growth and order trend jobs, with their SQL definitions."""
