"""Transit operators: transformations that take DataFrames and return a DataFrame.

Parameter names identify the expected table:

``stop_times``
    Raw stop times from the feed.
``arrivals``
    Stop times of the sampled trips, labelled with ``source`` (the schedule version) and ``service_id`` (the service
    day). Each operator's docstring lists any additional required columns.
``stops``
    Platforms, one row per ``stop_id``. Platforms that share a ``stop_code`` form a station.
``stop_versions``
    Platforms with a ``source`` column, one row per version and ``stop_id``.
"""
