"""Reusable DataFrame -> DataFrame transforms."""
