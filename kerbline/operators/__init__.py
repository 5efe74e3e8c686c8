"""DataFrame-to-DataFrame transformations that neither read input tables nor publish output."""
