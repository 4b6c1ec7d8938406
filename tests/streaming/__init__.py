"""Tests for `oddsmith.streaming`."""
