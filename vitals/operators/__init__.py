"""DataFrame transformations: export selection, typing, series, labs, reports and analytics."""
