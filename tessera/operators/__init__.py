"""Table operators: DataFrame in, DataFrame out, all lazy."""
