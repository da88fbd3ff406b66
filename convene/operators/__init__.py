"""DataFrame-in, DataFrame-out operators of the event-operations domain."""
