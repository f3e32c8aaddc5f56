"""Graph algorithms on DataFrames. Each iteration is materialized, so losing an executor costs at most one iteration."""
