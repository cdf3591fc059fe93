"""Analysis logic as DataFrame transformations, independent of output locations."""
