"""DataFrame -> DataFrame report operators."""
