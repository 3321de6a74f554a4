"""DataFrame-to-DataFrame operators: cleaning, star schema, warehouse mapping,
reports, data quality, sampling, metrics, encoding, dimensions and the fraud model."""
