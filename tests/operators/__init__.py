"""Tests for `oddsmith.operators`."""
