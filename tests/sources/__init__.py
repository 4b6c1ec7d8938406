"""Tests for `oddsmith.sources`."""
