"""Tests for `oddsmith.vision`."""
