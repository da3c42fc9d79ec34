"""DataFrame-in, DataFrame-out building blocks of the route-delay jobs."""
