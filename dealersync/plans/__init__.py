"""Pipelines, report views, reports, checks and the runnable jobs."""
