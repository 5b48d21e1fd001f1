"""Business logic that transforms source DataFrames into result DataFrames."""
