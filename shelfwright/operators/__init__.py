"""DataFrame transformations used to compose jobs, streams and queries."""
