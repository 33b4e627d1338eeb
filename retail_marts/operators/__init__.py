"""Reusable distributed operators: latest-by-key, version history, checks, bins, peaks."""
