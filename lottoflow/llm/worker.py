"""One large object at a time in each Python worker.

Spark reuses workers from stage to stage. Encoders with their caches and models are costly
to build, so a worker keeps the one that it used last; as soon as a stage needs another,
the earlier one is dropped. Memory is thus bounded by the largest object, not by their sum.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

_held: dict[Hashable, object] = {}


def hold(key: Hashable, make: Callable[[], object]):
    """The object that ``make`` builds for ``key``, kept until the worker holds another one."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Drop the object that the worker holds."""
    _held.clear()
