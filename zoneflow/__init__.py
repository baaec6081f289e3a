"""zoneflow: bike-share demand analytics as composable Spark DataFrame jobs.

The library turns raw trip and weather records into clean tables, derives a
station dimension and zones, builds a dense zone-by-hour panel of departures
and arrivals with the city weather, derives forecasting features, trains and
evaluates a boosted-tree forecaster, and answers serving and exploratory
queries. Every operator takes and returns DataFrames; nothing is collected to
the driver except bounded results such as model metrics.
"""

NEW_YORK = "America/New_York"
