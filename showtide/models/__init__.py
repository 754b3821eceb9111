"""Trained models. Training examples and per-user parameters always remain in distributed tables."""
