"""DataFrame transforms: cleaning, ordering, scaling and regression."""
