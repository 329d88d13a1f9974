"""Tests for the text preprocessing operators."""
