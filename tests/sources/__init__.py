"""Tests for reading and writing tables."""
