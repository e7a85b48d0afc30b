"""Reusable operators: data checks, ranking and Pareto prefixes, day runs and approximate aggregates."""
