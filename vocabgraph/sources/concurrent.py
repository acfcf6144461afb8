"""Run independent Spark actions at the same time.

Writes of unrelated tables do not depend on each other. Submitting them from a few driver
threads lets the scheduler run their stages side by side, so a small table does not wait
behind a large one and the executors stay busy. Every action still runs as an ordinary
Spark job; any failure is raised once all have finished or failed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import InheritableThread


def run_all(actions: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run each action in its own driver thread; returns their results by name."""
    if len(actions) <= 1:
        return {name: act() for name, act in actions.items()}
    results: dict[str, object] = {}
    errors: list[BaseException] = []

    def call(name: str, act: Callable[[], object]) -> None:
        try:
            results[name] = act()
        except BaseException as e:
            errors.append(e)

    threads = [InheritableThread(target=call, args=(name, act)) for name, act in actions.items()]
    for chunk_start in range(0, len(threads), max_workers):
        chunk = threads[chunk_start:chunk_start + max_workers]
        for th in chunk:
            th.start()
        for th in chunk:
            th.join()
    if errors:
        raise errors[0]
    return results

