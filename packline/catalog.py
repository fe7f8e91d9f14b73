"""The batch jobs by name, for the command line and for tests.

A job is a public function of a jobs module that takes ``(spark, root)``
and needs no other argument.
"""

from __future__ import annotations

import inspect

from packline.plans import audits, catalogue, dumping, forecast, forecast_model, growers, ledger, loading, origins, packing, pallets, production, reception, rotation, sales, snapshots, stock, traceability
from packline.sources import load

_MODULES = (
    audits, catalogue, dumping, forecast, forecast_model, growers, ledger, load, loading, origins, packing, pallets, production,
    reception, rotation, sales, snapshots, stock, traceability,
)



def _is_job(function) -> bool:
    first, *rest = inspect.signature(function).parameters.values()
    return first.name == "spark" and [p.name for p in rest if p.default is p.empty] == ["root"]


JOBS = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and inspect.signature(function).parameters and _is_job(function)
}
