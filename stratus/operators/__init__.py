"""DataFrame-to-DataFrame building blocks for loading, modelling and checking."""
