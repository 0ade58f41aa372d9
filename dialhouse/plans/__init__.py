"""Scheduled jobs: raw file preprocessing, the three feed loads, and end-to-end pipelines."""
