"""DataFrame operators: ordering, cleaning, daily roll-ups, trends, metrics, models."""
