"""DataFrame operators: projections, filters, the date gate and aggregates."""
