"""Tests for job inputs, outputs and failure recovery."""
