"""Table-agnostic operators that transform DataFrames or fit models on them."""
