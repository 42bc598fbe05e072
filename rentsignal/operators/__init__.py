"""DataFrame operators: row selection, tags, encoders, geo, sampling, model."""
