"""Tests for `oddsmith.functions`."""
