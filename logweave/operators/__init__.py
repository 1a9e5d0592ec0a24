"""Reusable DataFrame -> DataFrame steps shared by the jobs."""
