"""Tests for `oddsmith.models`."""
