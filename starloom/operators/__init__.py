"""DataFrame-to-DataFrame operators: keys, lookups, quality checks, profiling, graphs and sketches."""
