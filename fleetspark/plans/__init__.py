"""Jobs over a data folder: each function takes (spark, data_dir, ...) and returns a DataFrame.

A data folder holds the tables ``bus_pings``, ``bus_pings_drift``,
``weather_obs`` and ``stat_cells`` as Parquet.  Parameters such as the service
day or the station default to values derived from the data or to the city's
main station.
"""
