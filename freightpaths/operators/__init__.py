"""DataFrame transformations that turn raw inputs into a ranked routing guide."""
