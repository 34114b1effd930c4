"""Pipelines that extract company news from stored web pages and score its sentiment."""
