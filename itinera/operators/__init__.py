"""DataFrame -> DataFrame operators: events, payments, reservation history, metrics, quality."""
