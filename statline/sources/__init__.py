"""Readers for landed feed tables and downloaded files."""
