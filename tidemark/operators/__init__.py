"""DataFrame -> DataFrame transformations, one module per modeling area."""
