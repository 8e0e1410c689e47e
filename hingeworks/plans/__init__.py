"""Mail and hospital pipelines that transform DataFrames and write output tables."""
