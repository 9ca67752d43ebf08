"""DataFrame -> DataFrame operators: bars, reports, pricing, series, quality."""
