"""Readers for raw tables and documents, and storage for output tables."""
