"""Tests for the truthlag library."""
