"""Readers and writers for the commit table and its parameter tables."""
