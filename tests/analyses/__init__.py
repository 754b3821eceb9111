"""End-to-end tests for the analysis entry points in `showtide.queries`."""

from collections.abc import Callable

import pytest


def parametrize_analyses(*analyses: Callable) -> pytest.MarkDecorator:
    """Parametrize a test over `analyses`. The `rows` fixture provides the result of each."""
    return pytest.mark.parametrize("analysis", analyses)
