"""Readers and writers: register tables, yearly stages, landed pages and reloads."""
