"""Delivery and kitchen performance jobs, with their SQL definitions."""
