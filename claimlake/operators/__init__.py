"""DataFrame -> DataFrame operators: layers, measures and quality reports."""
