"""Content-based recommenders, their publishing job and evaluation utilities."""
