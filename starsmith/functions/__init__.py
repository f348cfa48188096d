"""Table-agnostic column expressions for data cleansing. They run in Spark's generated code."""
