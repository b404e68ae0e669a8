"""DataFrame operators: validation, scoring, velocity, summaries and table upkeep."""
