"""Registry of all reports, collected from the public functions of the report modules."""

import inspect

from wardcast.plans import (
    arrivals,
    features,
    forecasts,
    models,
    revenue,
    segments,
    weather,
)

REPORTS = tuple(
    function
    for module in (arrivals, revenue, segments, weather, features, forecasts, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
)
