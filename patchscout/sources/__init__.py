"""Readers and writers for tables, image folders and versioned outputs."""
