"""DataFrame-in, DataFrame-out operators: statistics, rankings, diagnostics."""
