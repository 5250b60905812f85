"""Generate Hypothesis examples in batches, so tests run one Spark job per batch instead of one per example."""

from __future__ import annotations

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis.strategies import SearchStrategy


def draw(strategy: SearchStrategy, max_examples: int) -> list:
    examples = []

    @settings(
        max_examples=max_examples,
        derandomize=True,
        deadline=None,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def collect(example):
        examples.append(example)

    collect()
    return examples
