"""DataFrame-to-DataFrame operators: joins, merges, ordering, profiling and sketches."""
