"""Unit tests for individual operators on small inputs."""
