"""Vendor sheet jobs, with their SQL definitions."""
