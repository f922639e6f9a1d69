"""DataFrame-in, DataFrame-out operators of the calendar engine."""
