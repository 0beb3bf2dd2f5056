"""DataFrame operators of pair inference and of the ancestor report."""
