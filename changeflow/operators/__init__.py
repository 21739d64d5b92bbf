"""DataFrame transformations. Invalid rows are returned with a reason instead of raising an exception."""
