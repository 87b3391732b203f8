"""DataFrame operators: tokens, counts, reports, growth, tables, graphs and models."""
