"""Test that the self-attentive model's layers allocate few temporary arrays and dropout preserves the RNG stream."""

import numpy as np
import pytest

from showtide.models import layers
from tests.support.memory import measure_peak_bytes


@pytest.mark.parametrize("rate", [0, 0.2, 0.5, 0.999])
def test_dropout_mask_and_rng_state_match_uniform_sampling(rate):
    rng = np.random.default_rng(3)
    reference_rng = np.random.default_rng(3)
    for count in (0, 1, 0, 1, 2, 7, 4, 7, 100_001, 6):
        assert np.array_equal(
            layers.bernoulli_mask(rng, count, rate),
            reference_rng.random(count, np.float32) >= rate,
        )
        assert rng.random() == reference_rng.random()
    assert np.array_equal(
        rng.integers(1000, size=5), reference_rng.integers(1000, size=5)
    )


@pytest.mark.parametrize("layer", [layers.normalize, layers.softmax])
def test_backward_pass_allocates_at_most_one_full_size_array(layer):
    x = np.random.default_rng(0).standard_normal((4, 100, 128), np.float32)
    _, backward = layer(None, x)
    assert measure_peak_bytes(lambda: backward(x)) < 1.5 * x.nbytes
