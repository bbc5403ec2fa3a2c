"""Column expressions shared by the analyses. All are JVM built-ins except
the near-antipodal geodesic fallback, which is an Arrow-batched pandas UDF."""
