"""Library tests that use small inline datasets and the sample tables."""
