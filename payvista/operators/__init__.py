"""DataFrame -> DataFrame operators: conforming, rollups, segments, watchlist."""
