"""Stock and coin history: listings define tracked assets, RAW stores quotes, GOLD serves dashboards."""
