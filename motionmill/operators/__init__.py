"""DataFrame transformations that never require a whole recording to fit in a single task."""
