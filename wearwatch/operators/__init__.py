"""DataFrame operators. They use built-in expressions and never load an entire long series into a single task."""
