"""Tests for `oddsmith.plans`."""
