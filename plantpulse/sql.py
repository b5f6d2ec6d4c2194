"""Reference SQL of the queries whose result plain SQL states, collected by name."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from plantpulse.plans import alerting, registry, training

    out: dict[str, str] = {}
    for module in (alerting, registry, training):
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out
