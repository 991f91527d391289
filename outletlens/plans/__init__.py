"""Pipelines and reports: the feed loads, standing reports, analytics, audits and models."""
