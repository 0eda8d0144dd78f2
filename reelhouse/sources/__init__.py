"""Readers and writers: input tables, API responses, the data lake and the warehouse."""
