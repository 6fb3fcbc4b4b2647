"""Models trained on historical trips: demand, durations, destinations, riders and station types."""
