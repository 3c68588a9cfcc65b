"""Keyed DataFrame operators: ordered scans, cleaning, grids, episodes, waves,
snapshots, repairs and forecasts."""
