"""Readers and writers for the landing zone, tables and scratch storage."""
