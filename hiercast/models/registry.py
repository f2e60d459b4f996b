"""Model names accepted by the forecasting jobs.

Every entry maps a name to a function of a :class:`hiercast.models.ets.Block`.
``Naive`` and ``SeasonalNaive`` are also available as pure DataFrame jobs
(:mod:`hiercast.operators.baselines`).
"""

from __future__ import annotations

MODELS = {
}


def get_model(name: str):
    try:
        return MODELS[name]
    except KeyError:
        raise ValueError(f"unknown model {name!r}; choose one of {sorted(MODELS)}") from None
