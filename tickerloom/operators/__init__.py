"""DataFrame transformations. They take and return DataFrames and never write to the data lake."""
