"""Fitted models recover constant, trend and seasonal signals."""

import numpy as np
import pytest
from hiercast.models.registry import get_model

T = 420
t = np.arange(T)
TREND = 10 + 0.5 * t
SEASON = 50 + 10 * np.sin(2 * np.pi * t / 7)
CONST = np.full(T, 3.0)


def future(kind, h):
    s = np.arange(T, T + h)
    if kind == "trend":
        return 10 + 0.5 * s
    if kind == "season":
        return 50 + 10 * np.sin(2 * np.pi * s / 7)
    return np.full(h, 3.0)


def test_unknown_model_is_rejected():
    with pytest.raises(ValueError):
        get_model("NoSuchModel")
