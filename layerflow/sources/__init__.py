"""Readers for landed files, stored API responses, declared schemas and tables."""
