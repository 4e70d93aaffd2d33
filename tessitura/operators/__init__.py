"""Table-level operators: DataFrame in, DataFrame (or a small result) out."""
