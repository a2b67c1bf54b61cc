"""DataFrame transformations for posting, and the skew-resistant primitives they use."""
