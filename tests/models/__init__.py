"""Tests for model training."""
