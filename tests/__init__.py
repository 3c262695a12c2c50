"""Tests for the wavetally package."""
