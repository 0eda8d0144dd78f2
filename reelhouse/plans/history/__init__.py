"""Snapshot history: listings, versions, changes, rankings and genre trends."""
